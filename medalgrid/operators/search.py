"""Searches over the medals table: projections, Boolean filters and podium templates.

All filters are plain column predicates, so Spark pushes substring tests into
the scan and keeps the whole search in one generated stage without a shuffle.
Results are not capped here; :func:`first_results` makes a capped, ordered page.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medalgrid.functions.terms import term_matches
from medalgrid.schema import KEY_COLUMNS, MEDAL_COLUMNS, MEDALIST_COLUMNS, NATION_COLUMNS

MEDALIST_VIEW = KEY_COLUMNS + MEDALIST_COLUMNS
NATION_VIEW = KEY_COLUMNS + NATION_COLUMNS


def select_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Project the chosen medal columns (all nine by default), keeping duplicates."""
    return df.select(*(columns or MEDAL_COLUMNS))


def search(
    df: DataFrame, predicate: Column, columns: Sequence[str] | None = None, order_by: str | Column | None = None
) -> DataFrame:
    """Rows for which ``predicate`` is true, projected to ``columns``.

    ``order_by`` sorts before the projection, so it may name a column that isn't returned.

    Build ``predicate`` from :func:`medalgrid.functions.terms.criterion` with
    ``&``, ``|`` and ``~``; SQL three-valued logic applies, so a criterion on a
    null value is unknown and the row is dropped under both it and its negation.
    """
    found = df.filter(predicate)
    return select_columns(found if order_by is None else sort_results(found, order_by), columns)


def _all_match(columns: Sequence[str], terms: Sequence[str | Column], **flags) -> Column:
    cond = None
    for c, t in zip(columns, terms):
        m = term_matches(c, t, **flags)
        cond = m if cond is None else cond & m
    return cond


def podium_predicate(columns: Sequence[str], terms: Sequence[str | Column], **flags) -> Column:
    """Each term matches its slot, in order."""
    return _all_match(columns, terms, **flags)


def any_order_predicate(columns: Sequence[str], terms: Sequence[str | Column], **flags) -> Column:
    """The terms can be assigned one to one to the slots in some order.

    One OR over the distinct assignments: a repeated term needs two matching
    slots and a tied slot serves only one term.
    """
    cond = None
    seen = set()
    for perm in permutations(range(len(columns))):
        key = tuple((columns[i], str(terms[j])) for j, i in enumerate(perm))
        if key in seen:
            continue
        seen.add(key)
        m = _all_match([columns[i] for i in perm], terms, **flags)
        cond = m if cond is None else cond | m
    return cond


def any_slot_predicate(columns: Sequence[str], term: str | Column, **flags) -> Column:
    """The term matches at least one of the slots."""
    cond = None
    for c in columns:
        m = term_matches(c, term, **flags)
        cond = m if cond is None else cond | m
    return cond


def podium_by_nation(df: DataFrame, gold: str, silver: str, bronze: str, order_by: str | Column | None = None, **flags) -> DataFrame:
    """Editions whose gold, silver and bronze nations match the terms in order.

    The nations are the question and the winners the answer, so the medalist
    columns are returned.
    """
    return search(df, podium_predicate(NATION_COLUMNS, [gold, silver, bronze], **flags), MEDALIST_VIEW, order_by)


def podium_by_medalist(df: DataFrame, gold: str, silver: str, bronze: str, order_by: str | Column | None = None, **flags) -> DataFrame:
    """Editions whose gold, silver and bronze winners match the terms in order."""
    return search(df, podium_predicate(MEDALIST_COLUMNS, [gold, silver, bronze], **flags), MEDALIST_VIEW, order_by)


def podium_any_order(df: DataFrame, nations: Sequence[str], order_by: str | Column | None = None, **flags) -> DataFrame:
    """Editions where the three nation terms fill the podium in any order."""
    return search(df, any_order_predicate(NATION_COLUMNS, list(nations), **flags), NATION_VIEW, order_by)


def medals_of(df: DataFrame, name: str, order_by: str | Column | None = None, **flags) -> DataFrame:
    """Editions in which ``name`` appears in any medal slot, once per edition."""
    return search(df, any_slot_predicate(MEDALIST_COLUMNS, name, **flags), MEDALIST_VIEW, order_by)


# --- ordered, capped result pages -------------------------------------------

def sort_keys(order_by: str | Column, columns: Sequence[str]) -> list[Column]:
    """Sort on ``order_by``, then the other columns in order, ascending, nulls first."""
    first = F.col(order_by) if isinstance(order_by, str) else order_by
    rest = [c for c in columns if not (isinstance(order_by, str) and c == order_by)]
    return [first.asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in rest]


def sort_results(df: DataFrame, order_by: str | Column) -> DataFrame:
    """Sort deterministically: the chosen column first, every other column breaks ties."""
    return df.orderBy(*sort_keys(order_by, df.columns))


# Above this many rows a page is numbered with per-partition offsets instead of
# one window over the capped rows.
_WINDOW_RANK_MAX = 100_000


def first_results(
    df: DataFrame, order_by: str = "Year", limit: int | None = 1000, rank_col: str = "rank"
) -> DataFrame:
    """The first ``limit`` rows in a deterministic order, numbered from 1.

    A small limit runs as a distributed top-k (each task keeps its best
    ``limit`` rows) and numbers the few survivors; a larger or no limit range
    sorts everything, numbers rows with per-partition offsets and keeps the
    first ``limit``, so no single task holds the page.
    """
    columns = df.columns
    keys = sort_keys(order_by, columns)
    if limit is not None and limit <= _WINDOW_RANK_MAX:
        top = df.orderBy(*keys).limit(limit)
        ranked = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*keys)))
        return ranked.select(F.col(rank_col).cast("int"), *columns)
    numbered = number_sorted(df.orderBy(*keys), rank_col)
    if limit is not None:
        numbered = numbered.filter(F.col(rank_col) <= limit)
    return numbered.select(F.col(rank_col).cast("int"), *columns)


def number_sorted(ordered: DataFrame, rank_col: str = "rank") -> DataFrame:
    """Number the rows of a sorted DataFrame 1, 2, ... without one-task windows.

    The sorted rows are checkpointed so their partition layout is fixed;
    each partition's row count (one small row per partition) gives its
    offset, and rows are numbered inside their partition from that offset.
    """
    from medalgrid.session import cut_lineage

    fixed = cut_lineage(ordered.withColumn("_pid", F.spark_partition_id()))
    local = fixed.withColumn("_mid", F.monotonically_increasing_id())
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = sizes.select(
        "_pid", "_first",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    numbered = local.join(F.broadcast(offsets), "_pid").withColumn(
        rank_col, F.coalesce(F.col("_before"), F.lit(0)) + (F.col("_mid") - F.col("_first")) + 1
    )
    return numbered.drop("_pid", "_mid", "_first", "_before")


# --- saved searches ------------------------------------------------------------

# At most this many saved searches are evaluated in one scan of the medals table;
# a longer list is split into passes of this size.
SEARCHES_PER_PASS = 2_000


def _search_tests(searches: list) -> tuple[list[tuple[str, str]], list[tuple[int, str, list[int]]]]:
    """Distinct (column, term) tests of the searches, and each search's test indexes."""
    tests: dict[tuple[str, str], int] = {}

    def t(col: str, term: str | None) -> int:
        return tests.setdefault((col, term or ""), len(tests))

    plans = []
    for sid, kind, t1, t2, t3 in searches:
        terms = [t1, t2, t3]
        if kind == "podium_nation":
            idx = [t(c, x) for c, x in zip(NATION_COLUMNS, terms)]
        elif kind == "podium_medalist":
            idx = [t(c, x) for c, x in zip(MEDALIST_COLUMNS, terms)]
        elif kind == "any_order":
            idx = [t(c, x) for x in terms for c in NATION_COLUMNS]
        elif kind == "medalist":
            idx = [t(c, t1) for c in MEDALIST_COLUMNS]
        else:
            continue
        plans.append((sid, kind, idx))
    return list(tests), plans


def _search_condition_sql(kind: str, m: list[str]) -> str:
    """SQL over test-column names (no user text) for one search's match rule."""
    if kind in ("podium_nation", "podium_medalist"):
        return f"({m[0]} AND {m[1]} AND {m[2]})"
    if kind == "medalist":
        return f"({m[0]} OR {m[1]} OR {m[2]})"
    # any_order: m[3 * term + slot]; the terms take the slots one to one
    perms = [f"({m[p[0]]} AND {m[3 + p[1]]} AND {m[6 + p[2]]})" for p in permutations(range(3))]
    return "(" + " OR ".join(perms) + ")"


def _spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores when the input has fewer splits than cores.

    Matching many searches is CPU work per row; a large input already has
    many splits, so this only changes plans over small inputs.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def _matched_ids(medals: DataFrame, searches: list) -> DataFrame:
    """Rows with the ids of the given searches they match.

    Every distinct (column, term) test is computed once into its own column,
    then one expression over those columns lists the ids of the matching
    searches.  The statement is built in one call: the terms are bound as
    named parameters, so they become literal values (each LIKE pattern
    compiled once, wildcard-free terms turned into substring tests) and never
    become SQL text.
    """
    from medalgrid.functions.terms import like_pattern

    spark = medals.sparkSession
    tests, plans = _search_tests(searches)
    names = [f"_m{i}" for i in range(len(tests))]
    view = f"_medals_{uuid.uuid4().hex}"
    _spread(medals.select(*MEDAL_COLUMNS)).createOrReplaceTempView(view)
    cols = ", ".join(MEDAL_COLUMNS)
    test_sql = ", ".join(
        f"(CAST({c} AS STRING) LIKE :p{i}) AS {n}" for i, ((c, _), n) in enumerate(zip(tests, names))
    )
    cases = ", ".join(
        f"CASE WHEN {_search_condition_sql(kind, [names[i] for i in idx])} THEN CAST({int(sid)} AS BIGINT) END"
        for sid, kind, idx in plans
    ) or "CAST(NULL AS BIGINT)"
    sql = (
        f"SELECT explode(filter(array({cases}), x -> x IS NOT NULL)) AS search_id, {cols} "
        f"FROM (SELECT {cols}{', ' + test_sql if test_sql else ''} FROM {view})"
    )
    args = {f"p{i}": like_pattern(term) for i, (_, term) in enumerate(tests)}
    try:
        return spark.sql(sql, args=args) if args else spark.sql(sql)
    finally:
        spark.catalog.dropTempView(view)


def batch_saved_searches(medals: DataFrame, searches: DataFrame) -> DataFrame:
    """Every (search, matching row) pair, in one scan of the medals table per pass.

    The search list is small and read in bounded pages (``SEARCHES_PER_PASS``
    per pass): its terms become literal predicates, so Spark compiles each
    pattern once, rewrites wildcard-free terms into substring tests and keeps
    the scan in generated code.  Each row emits the ids of the searches it
    matches; a row never meets a search it does not match.
    """
    cols = ["search_id"] + MEDAL_COLUMNS
    ordered = searches.select("search_id", "kind", "term1", "term2", "term3").orderBy("search_id")
    out = None
    start = 0
    while True:
        page = [tuple(r) for r in ordered.offset(start).limit(SEARCHES_PER_PASS + 1).collect()]
        if not page:
            break
        part = _matched_ids(medals, page[:SEARCHES_PER_PASS]).select(*cols)
        out = part if out is None else out.unionByName(part)
        if len(page) <= SEARCHES_PER_PASS:
            break
        start += SEARCHES_PER_PASS
    if out is None:
        schema = medals.select(F.lit(0).cast("bigint").alias("search_id"), *MEDAL_COLUMNS).schema
        return medals.sparkSession.createDataFrame([], schema)
    return out


def saved_search_hit_counts(medals: DataFrame, searches: DataFrame) -> DataFrame:
    """Matching rows per saved search, zero included."""
    hits = batch_saved_searches(medals, searches).groupBy("search_id").agg(F.count(F.lit(1)).alias("hits"))
    return (
        searches.select("search_id", "kind")
        .join(hits, "search_id", "left")
        .select("search_id", "kind", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"))
    )
