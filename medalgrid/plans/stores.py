"""Incremental table maintenance: page store and page-derived medals, batch by batch."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medalgrid.functions.markup import join_slot
from medalgrid.operators import extract
from medalgrid.plans.common import load
from medalgrid.schema import MEDALIST_COLUMNS, NATION_COLUMNS, PAGE_MEDALS_COLUMNS, PAGE_MEDALS_DDL
from medalgrid.session import fits, new_run_dir
from medalgrid.sources.store import PageDerivedStore, PageStore


def monthly_batches(fetches: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Split fetches into batches by calendar month of ``fetched_at``, oldest first.

    Only the month values (one per batch) reach the driver.
    """
    month = F.date_trunc("month", F.col("fetched_at"))
    months = [r[0] for r in fetches.select(month.alias("m")).distinct().orderBy("m").collect()]
    for i, m in enumerate(months):
        # A range on the stored column, unlike a test of its month, lets the scan skip files and row groups.
        end = F.lit(m) + F.expr("INTERVAL 1 MONTH")
        yield i, fetches.filter((F.col("fetched_at") >= F.lit(m)) & (F.col("fetched_at") < end))


def medal_rows(sports: DataFrame):
    """Derivation used by the medals store: accepted rows and rejects of the given pages.

    The size check of the sport dimension runs once here, not once per batch.
    """
    small = fits(sports, extract.SPORTS_BROADCAST_MAX)

    def derive(pages: DataFrame) -> DataFrame:
        c = extract.classify_rows(pages, sports, broadcast_sports=small)
        return c.select(
            "page_key", "row_pos", "Year", "Sport", "Discipline",
            *[join_slot(F.col(s), "medalist").alias(m) for s, m in zip(extract.SLOTS, MEDALIST_COLUMNS)],
            *[join_slot(F.col(s), "nation").alias(n) for s, n in zip(extract.SLOTS, NATION_COLUMNS)],
            "reason",
        )

    return derive


def medals_store(spark: SparkSession, path: str, sports: DataFrame) -> PageDerivedStore:
    return PageDerivedStore(spark, path, medal_rows(sports), kinds=["discipline"])


def store_medals(store: PageDerivedStore, spark: SparkSession) -> DataFrame:
    """Accepted medal rows of a medals store (empty table when nothing was stored)."""
    rows = store.rows()
    if rows is None:
        return spark.createDataFrame([], PAGE_MEDALS_DDL)
    return rows.filter(F.col("reason").isNull()).select(*PAGE_MEDALS_COLUMNS)


def store_rejects(store: PageDerivedStore) -> DataFrame | None:
    rows = store.rows()
    return None if rows is None else rows.filter(F.col("reason").isNotNull()).select("page_key", "row_pos", "reason")


def upsert_page_store(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the fetches month by month into a page store; return the store."""
    store = PageStore(spark, out_dir or new_run_dir(spark, "page-store"))
    for batch_id, batch in monthly_batches(load(spark, tables_dir, "site_pages")):
        store.apply(batch, batch_id)
    return store.pages()


def upsert_medals_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the fetches month by month into the page-derived medals table.

    A refetched page's rows are replaced by those of its newer fetch; rejects
    stay in the same store as quarantine rows.
    """
    store = medals_store(spark, out_dir or new_run_dir(spark, "medals-store"), load(spark, tables_dir, "sport_codes"))
    for batch_id, batch in monthly_batches(load(spark, tables_dir, "site_pages")):
        store.apply(batch, batch_id)
    return store_medals(store, spark)
