"""Streaming jobs: start functions return the running query; run functions drain the input.

``start_*`` functions take a streaming DataFrame, an output folder and a
checkpoint folder, so they can run continuously on any file or message
source.  The ``run_*`` jobs stream a table folder to completion
(``availableNow``) and return the resulting table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from medalgrid.operators import crawl, feed, fetchlog
from medalgrid.operators.pages import successful
from medalgrid.plans.stores import medals_store, store_medals
from medalgrid.schema import AWARD_ROWS, MEDAL_COLUMNS
from medalgrid.session import new_run_dir
from medalgrid.sources.results import normalise_results
from medalgrid.sources.store import KeyedTable, PageDerivedStore
from medalgrid.sources.tables import read_table
from medalgrid.streaming.outages import OutageWatch
from medalgrid.streaming.sources import stream_table


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def _drain(q: StreamingQuery) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# --- append-only outputs through the exactly-once file sink ------------------

def start_result_lines_to_medals(lines: DataFrame, out: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Normalise arriving result lines into the medals table (append, exactly once)."""
    w = normalise_results(lines).writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return _trigger(w.outputMode("append"), available_now).start()


def start_dedupe_award_rows(awards: DataFrame, out: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Emit each distinct feed row once, at its first arrival, however late its copies come.

    The set of rows seen is kept in the state store; a RocksDB state store
    provider keeps it on local disk with checkpoints in the shared folder.
    """
    w = awards.dropDuplicates().writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return _trigger(w.outputMode("append"), available_now).start()


# --- keyed outputs merged per micro-batch ----------------------------------------

def start_nation_medal_counts(awards: DataFrame, out: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Running medal counts per nation; identical re-delivered rows count once."""
    counts = (
        awards.filter(feed.valid_place() & F.col("nation").isNotNull())
        .dropDuplicates()
        .groupBy("nation")
        .agg(
            F.count(F.when(F.col("place") == 1, 1)).alias("gold"),
            F.count(F.when(F.col("place") == 2, 1)).alias("silver"),
            F.count(F.when(F.col("place") == 3, 1)).alias("bronze"),
        )
        .withColumn("total", F.col("gold") + F.col("silver") + F.col("bronze"))
    )
    table = KeyedTable(awards.sparkSession, out, ["nation"])
    w = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return _trigger(w.foreachBatch(lambda df, bid: table.upsert(df, bid)), available_now).start()


def start_fetch_stats(log: DataFrame, out: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Per host and day request statistics; a line logged twice counts once.

    No line is ever too late, so the state keeps every request id and every (host, day).
    """
    stats = (
        fetchlog.host_day_columns(log.dropDuplicates(["request_id"]))
        .groupBy("host", "day")
        .agg(*fetchlog.stats_aggregates())
    )
    table = KeyedTable(log.sparkSession, out, ["host", "day"])
    w = stats.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return _trigger(w.foreachBatch(lambda df, bid: table.upsert(df, bid)), available_now).start()


def start_award_rows_to_medals(awards: DataFrame, out: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Per-event medal rows kept current; late rows update their event whatever the delay.

    The state holds each event's distinct winners; every micro-batch
    rewrites the medal rows of the events it touched.
    """
    winner = F.when(feed.valid_place(), F.struct("place", "tie_pos", "medalist", "nation"))
    per_event = awards.dropDuplicates().groupBy("event_id").agg(
        F.max("Year").alias("Year"),
        F.max("Sport").alias("Sport"),
        F.max("Discipline").alias("Discipline"),
        F.collect_list(winner).alias("_w"),
    )
    table = KeyedTable(awards.sparkSession, out, ["event_id"])

    def merge(df: DataFrame, bid: int) -> None:
        table.upsert(feed.event_slots(df.withColumn("_w", F.sort_array("_w"))), bid)

    w = per_event.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return _trigger(w.foreachBatch(merge), available_now).start()


def start_pages_to_medals(fetches: DataFrame, sports: DataFrame, out: str, checkpoint: str,
                          available_now: bool = False) -> StreamingQuery:
    """Page-derived medals kept current: a newer successful fetch replaces its page's rows."""
    store = medals_store(fetches.sparkSession, out, sports)
    w = fetches.writeStream.option("checkpointLocation", checkpoint)
    return _trigger(w.foreachBatch(lambda df, bid: store.apply(df, bid)), available_now).start()


def _link_rows(pages: DataFrame) -> DataFrame:
    """Links of seed and sport pages keyed by their source page (as ``page_key``)."""
    seeds = crawl.sport_links(pages.filter(F.col("kind") == "seed")).withColumn("kind", F.lit("sport"))
    sports = crawl.discipline_links(pages.filter(F.col("kind") == "sport")).withColumn("kind", F.lit("discipline"))
    return seeds.unionByName(sports).select(
        F.col("source_key").alias("page_key"), "pos", F.col("page_key").alias("target_key"), "url", "kind"
    )


class Frontier:
    """Stores behind the streaming crawl frontier.

    ``links`` holds the links of the newest fetch of every seed and sport
    page, ``stored`` the keys with a successful fetch and ``state`` one row
    per link target that was ever decided, with a pending flag.  A batch only
    re-decides the targets it can change: those linked from pages that got a
    newer fetch (by their old or new links) and those it stored.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.links = PageDerivedStore(spark, root + "/links", _link_rows, kinds=["seed", "sport"])
        self.stored = KeyedTable(spark, root + "/stored", ["page_key"])
        self.state = KeyedTable(spark, root + "/pending", ["page_key"])
        self.spark = spark

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        changed_sources = self.links.apply(batch, batch_id)
        newly_stored = successful(batch).select("page_key").distinct()
        self.stored.upsert(newly_stored, batch_id)
        every_link = self.links.all_rows()
        touched = newly_stored
        if every_link is not None:
            by_changed = every_link.join(changed_sources, "page_key", "left_semi")
            touched = touched.unionByName(by_changed.select(F.col("target_key").alias("page_key")))
        touched = touched.distinct()
        self.state.upsert(self._decide(touched), batch_id)

    def _decide(self, targets: DataFrame) -> DataFrame:
        """Pending flag, smallest url and kind of each given target, from the current stores."""
        links = self.links.rows()
        if links is None:
            links = self.spark.createDataFrame([], "target_key string, url string, kind string")
        linked = links.select(F.col("target_key").alias("page_key"), "url", "kind").join(
            targets, "page_key", "left_semi"
        )
        found = linked.groupBy("page_key").agg(
            F.min("url").alias("url"),
            F.when(F.max(F.col("kind") == "sport"), "sport").otherwise("discipline").alias("kind"),
        )
        stored = self.stored.folders.read()
        stored_keys = (
            stored.select("page_key").join(targets, "page_key", "left_semi").distinct()
            if stored is not None else self.spark.createDataFrame([], "page_key string")
        )
        is_stored = stored_keys.withColumn("_stored", F.lit(True))
        return (
            targets.join(found, "page_key", "left")
            .join(is_stored, "page_key", "left")
            .select(
                "page_key", "url", "kind",
                (F.col("url").isNotNull() & F.col("_stored").isNull()).alias("pending"),
            )
        )

    def pending(self) -> DataFrame:
        state = self.state.current()
        if state is None:
            return self.spark.createDataFrame([], "page_key string, url string, kind string")
        return state.filter(F.col("pending")).select("page_key", "url", "kind")


def start_pending_fetches(fetches: DataFrame, out: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Crawl frontier kept current: stored pages leave it, new seed and sport pages add links."""
    frontier = Frontier(fetches.sparkSession, out)
    w = fetches.writeStream.option("checkpointLocation", checkpoint)
    return _trigger(w.foreachBatch(lambda df, bid: frontier.apply(df, bid)), available_now).start()


def start_fetch_outages(log: DataFrame, out: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """One alert for every URL that has failed for a whole day without a success."""
    watch = OutageWatch(log.sparkSession, out)
    w = log.writeStream.option("checkpointLocation", checkpoint)
    return _trigger(w.foreachBatch(lambda df, bid: watch.apply(df, bid)), available_now).start()


# --- drained runs over a table folder ----------------------------------------

def _dirs(spark: SparkSession, name: str, out_dir: str | None, checkpoint_dir: str | None) -> tuple[str, str]:
    root = new_run_dir(spark, name)
    return out_dir or root + "/out", checkpoint_dir or root + "/checkpoint"


def run_result_lines_to_medals(spark: SparkSession, tables_dir: str, out_dir=None, checkpoint_dir=None) -> DataFrame:
    """Stream the result lines into the normalised medals table, exactly once; return it."""
    out, ck = _dirs(spark, "stream-lines", out_dir, checkpoint_dir)
    _drain(start_result_lines_to_medals(stream_table(spark, tables_dir, "result_lines"), out, ck, True))
    return spark.read.parquet(out).select(*MEDAL_COLUMNS)


def run_dedupe_award_rows(spark: SparkSession, tables_dir: str, out_dir=None, checkpoint_dir=None) -> DataFrame:
    """Stream the feed on with re-delivered identical rows removed; return the deduplicated feed."""
    out, ck = _dirs(spark, "stream-dedupe", out_dir, checkpoint_dir)
    _drain(start_dedupe_award_rows(stream_table(spark, tables_dir, "award_rows"), out, ck, True))
    return spark.read.schema(AWARD_ROWS).parquet(out)


def run_nation_medal_counts(spark: SparkSession, tables_dir: str, out_dir=None, checkpoint_dir=None) -> DataFrame:
    """Running gold, silver and bronze counts per nation over the streamed feed; return the final counts."""
    out, ck = _dirs(spark, "stream-nations", out_dir, checkpoint_dir)
    _drain(start_nation_medal_counts(stream_table(spark, tables_dir, "award_rows"), out, ck, True))
    return _read_or_empty(spark, out, "nation string, gold bigint, silver bigint, bronze bigint, total bigint", ["nation"])


def run_fetch_stats(spark: SparkSession, tables_dir: str, out_dir=None, checkpoint_dir=None) -> DataFrame:
    """Per host and day request statistics kept current from the streamed request log."""
    out, ck = _dirs(spark, "stream-fetch-stats", out_dir, checkpoint_dir)
    _drain(start_fetch_stats(stream_table(spark, tables_dir, "fetch_log"), out, ck, True))
    return _read_or_empty(
        spark, out,
        "host string, day date, requests bigint, ok bigint, client_errors bigint, "
        "server_errors bigint, no_response bigint, bytes bigint",
        ["host", "day"],
    )


def run_award_rows_to_medals(spark: SparkSession, tables_dir: str, out_dir=None, checkpoint_dir=None) -> DataFrame:
    """Per-event medal rows kept current while the feed streams in, late rows included."""
    out, ck = _dirs(spark, "stream-event-medals", out_dir, checkpoint_dir)
    _drain(start_award_rows_to_medals(stream_table(spark, tables_dir, "award_rows"), out, ck, True))
    return _read_or_empty(
        spark, out, "event_id bigint, Year int, Sport string, Discipline string, "
        + ", ".join(f"{c} string" for c in MEDAL_COLUMNS[3:]),
        ["event_id"],
    )


def run_pages_to_medals(spark: SparkSession, tables_dir: str, out_dir=None, checkpoint_dir=None) -> DataFrame:
    """Page-derived medals kept current while fetched pages stream in; return the medal rows."""
    out, ck = _dirs(spark, "stream-page-medals", out_dir, checkpoint_dir)
    sports = read_table(spark, tables_dir, "sport_codes")
    _drain(start_pages_to_medals(stream_table(spark, tables_dir, "site_pages"), sports, out, ck, True))
    return store_medals(medals_store(spark, out, sports), spark)


def run_pending_fetches(spark: SparkSession, tables_dir: str, out_dir=None, checkpoint_dir=None) -> DataFrame:
    """Crawl frontier kept current while fetched pages stream in; return the pending pages."""
    out, ck = _dirs(spark, "stream-frontier", out_dir, checkpoint_dir)
    _drain(start_pending_fetches(stream_table(spark, tables_dir, "site_pages"), out, ck, True))
    return Frontier(spark, out).pending()


def run_fetch_outages(spark: SparkSession, tables_dir: str, out_dir=None, checkpoint_dir=None) -> DataFrame:
    """Alerts for URLs that failed for a whole day, raised from the streamed request log; return all alerts."""
    out, ck = _dirs(spark, "stream-outages", out_dir, checkpoint_dir)
    _drain(start_fetch_outages(stream_table(spark, tables_dir, "fetch_log"), out, ck, True))
    return OutageWatch(spark, out).alerts()


def _read_or_empty(spark: SparkSession, path: str, ddl: str, keys: Sequence[str] = ()) -> DataFrame:
    table = KeyedTable(spark, path, list(keys)).current()
    cols = [c.strip().split(" ")[0] for c in ddl.split(",")]
    if table is None:
        return spark.createDataFrame([], ddl)
    return table.select(*cols)


# Reference SQL (DuckDB): the distinct rows of the feed, which the dedupe stream must end with.
DEDUPE_AWARD_ROWS_SQL = "SELECT DISTINCT * FROM award_rows"
