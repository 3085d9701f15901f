"""Keyed Parquet stores kept current batch by batch (append, then merge on read).

Each batch writes only its new rows into its own folder ``batch=<id>``;
readers keep, per key, the rows of the newest version.  Nothing is read and
overwritten in the same job, so a batch costs one write of its own size.
Rewriting the folder of a batch id makes a replayed batch a no-op, and
versions decide what is current, so batches arriving late or out of order
change only what the version rule says.  ``compact`` writes the current
rows as the first batch of a new store when the history has grown; the old
folder is left for its owner to retire.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medalgrid.operators.pages import latest_pages

BATCH = "batch"


class BatchFolders:
    """A Parquet folder with one sub-folder per batch id."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/{BATCH}={int(batch_id)}")

    def read_batch(self, batch_id: int, schema: str) -> DataFrame:
        """The rows that one batch wrote."""
        return self.spark.read.schema(schema).parquet(f"{self.path}/{BATCH}={int(batch_id)}")

    def read(self, exclude_batch: int | None = None) -> DataFrame | None:
        try:
            df = self.spark.read.parquet(self.path)
        except AnalysisException:
            return None
        if BATCH not in df.columns:
            return None
        if exclude_batch is not None:
            df = df.filter(F.col(BATCH) != F.lit(int(exclude_batch)))
        return df


def newest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Rows that come first in ``order`` within their key (each task keeps its own first)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") == 1).drop("_n")


class KeyedTable:
    """Rows keyed by ``keys``; the row of the latest batch holding a key is current.

    Batch ids must grow with time, as Structured Streaming's micro-batch ids
    do; replaying a batch id rewrites its folder.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.folders, self.keys = BatchFolders(spark, path), list(keys)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        self.folders.write(rows, batch_id)

    def current(self) -> DataFrame | None:
        df = self.folders.read()
        if df is None:
            return None
        return newest_per_key(df, self.keys, [F.col(BATCH).desc()]).drop(BATCH)

    def compact(self, new_path: str) -> "KeyedTable":
        """A store at ``new_path`` holding only the current rows, as batch 0."""
        out = KeyedTable(self.folders.spark, new_path, self.keys)
        cur = self.current()
        if cur is not None:
            out.upsert(cur, 0)
        return out


def _version() -> Column:
    return F.struct("fetched_at", "fetch_id")


class PageStore:
    """Newest successful fetch per page key, plus the raw log of every batch."""

    COLUMNS = ["page_key", "fetch_id", "url", "kind", "fetched_at", "html"]

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.raw = BatchFolders(spark, root + "/raw")
        self.store = BatchFolders(spark, root + "/pages")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Log the batch and add its fetches that are newer than the stored ones."""
        self.raw.write(batch, batch_id)
        upd = latest_pages(batch).select(*self.COLUMNS)
        held = self.store.read(exclude_batch=batch_id)
        if held is not None:
            versions = held.groupBy("page_key").agg(F.max(_version()).alias("_held"))
            upd = upd.join(versions, "page_key", "left").filter(
                F.col("_held").isNull() | (_version() > F.col("_held"))
            ).drop("_held")
        self.store.write(upd, batch_id)

    def pages(self) -> DataFrame | None:
        df = self.store.read()
        if df is None:
            return None
        return latest_pages(df.drop(BATCH).withColumn("status", F.lit(200))).select(*self.COLUMNS)

    def compact(self, new_root: str) -> "PageStore":
        """A store under ``new_root`` holding only the current pages (raw log not copied)."""
        out = PageStore(self.spark, new_root)
        cur = self.pages()
        if cur is not None:
            out.store.write(cur, 0)
        return out


class PageDerivedStore:
    """Rows derived from the newest successful fetch of each page.

    When a newer fetch of a page arrives, the rows derived from it replace all
    rows of the page's older fetch, even when there are fewer or none.  Each
    derived version also writes one marker row, so a page whose new fetch
    yields no rows still supersedes its old rows, and an older or repeated
    fetch changes nothing.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        derive: Callable[[DataFrame], DataFrame],
        kinds: Sequence[str] | None = None,
    ):
        self.spark = spark
        self.folders = BatchFolders(spark, path)
        self.derive, self.kinds = derive, kinds

    def _held_versions(self, exclude_batch: int | None = None) -> DataFrame | None:
        df = self.folders.read(exclude_batch)
        if df is None:
            return None
        return df.filter(F.col("_marker")).groupBy("page_key").agg(F.max(_version()).alias("_held"))

    def apply(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Add the rows of the batch's newer fetches; return those pages' keys."""
        upd = latest_pages(batch, self.kinds)
        held = self._held_versions(exclude_batch=batch_id)
        if held is not None:
            upd = upd.join(held, "page_key", "left").filter(
                F.col("_held").isNull() | (_version() > F.col("_held"))
            ).drop("_held")
        versions = upd.select("page_key", "fetched_at", "fetch_id")
        derived = self.derive(upd).join(versions, "page_key").withColumn("_marker", F.lit(False))
        markers = versions.withColumn("_marker", F.lit(True))
        self.folders.write(derived.unionByName(markers, allowMissingColumns=True), batch_id)
        written = self.folders.read()
        return written.filter(F.col("_marker") & (F.col(BATCH) == F.lit(int(batch_id)))).select("page_key")

    def all_rows(self) -> DataFrame | None:
        """Rows of every version, markers excluded (for finding what a change touched)."""
        df = self.folders.read()
        return None if df is None else df.filter(~F.col("_marker"))

    def _current(self) -> DataFrame | None:
        """Current rows and markers, with their versions."""
        df = self.folders.read()
        if df is None:
            return None
        current = df.filter(F.col("_marker")).groupBy("page_key").agg(F.max(_version()).alias("_cur"))
        return df.join(current, "page_key").filter(_version() == F.col("_cur")).drop("_cur", BATCH)

    def rows(self) -> DataFrame | None:
        cur = self._current()
        if cur is None:
            return None
        return cur.filter(~F.col("_marker")).drop("_marker", "fetched_at", "fetch_id")

    def compact(self, new_path: str) -> "PageDerivedStore":
        """A store at ``new_path`` holding only the current rows and markers, as batch 0."""
        out = PageDerivedStore(self.spark, new_path, self.derive, self.kinds)
        cur = self._current()
        if cur is not None:
            out.folders.write(cur, 0)
        return out
