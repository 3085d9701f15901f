"""Which rows a saved search would find now but not when it was saved, and the other way round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medalgrid.operators.search import batch_saved_searches
from medalgrid.schema import MEDAL_COLUMNS


def search_changes(history: DataFrame, searches: DataFrame) -> DataFrame:
    """One row per search, page and medal row that stood either when the search was saved or stands now, not both.

    ``history`` has the medal columns, ``page_key`` and the periods ``valid_from`` to ``valid_to`` in which a
    page showed the row. Rows that have stood since before the first search was saved can't differ and are left out early.
    """
    first = searches.agg(F.min("created_at").alias("first"))
    moved = history.join(F.broadcast(first)).where("valid_to IS NOT NULL OR valid_from > first")
    periods = moved.groupBy("page_key", *MEDAL_COLUMNS).agg(F.collect_list(F.struct("valid_from", "valid_to")).alias("periods"))
    matches = batch_saved_searches(periods.select(*MEDAL_COLUMNS).distinct(), searches)
    found = matches.join(searches.select("search_id", "created_at"), "search_id")
    same = [found[name].eqNullSafe(periods[name]) for name in MEDAL_COLUMNS]
    saved = F.col("created_at")
    stood = F.exists("periods", lambda p: (p["valid_from"] <= saved) & (p["valid_to"].isNull() | (saved < p["valid_to"])))
    stands = F.exists("periods", lambda p: p["valid_to"].isNull())
    pairs = found.join(periods, same).select("search_id", "page_key", *(found[name] for name in MEDAL_COLUMNS), stood.alias("stood"), stands.alias("stands"))
    change = F.when(F.col("stands"), "new").otherwise("gone").alias("change")
    return pairs.where("stood != stands").select("search_id", "page_key", *MEDAL_COLUMNS, change)
