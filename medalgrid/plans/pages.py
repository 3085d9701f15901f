"""Jobs over stored page fetches: extraction, crawl links and coverage."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medalgrid.functions.markup import linked_winner
from medalgrid.functions.text import host_of
from medalgrid.operators import alerts, athletes, crawl, extract, layouts, priority, ranking
from medalgrid.operators.pages import latest_pages, standing_periods, successful
from medalgrid.plans.common import load, written
from medalgrid.schema import MEDAL_COLUMNS, NATION_COLUMNS
from medalgrid.session import cut_lineage, new_run_dir

def classified_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate result rows of the newest stored discipline pages, with reject reasons."""
    pages = latest_pages(load(spark, tables_dir, "site_pages"), ["discipline"])
    return extract.classify_rows(pages, load(spark, tables_dir, "sport_codes"))

def page_medals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nine-column medal rows of the stored result pages (not written)."""
    return extract.medals_from_podiums(extract.podiums(classified_rows(spark, tables_dir)))

def write_medals_from_pages(
    pages: DataFrame, sports: DataFrame, out_dir: str | None = None, rejects_dir: str | None = None
) -> DataFrame:
    """Extract and write the medals table and its quarantine from stored pages.

    ``pages`` holds one page per key, such as the rows of a page store; the
    rows are classified once and kept while both tables are written: the
    accepted rows become the medals table, the others the quarantine.
    """
    spark = pages.sparkSession
    classified = extract.classify_rows(pages.filter(F.col("kind") == "discipline"), sports)
    classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        medals = extract.medals_from_podiums(extract.podiums(classified))
        rejects_dir = rejects_dir or new_run_dir(spark, "rejected-rows")
        extract.rejected_rows(classified).write.mode("overwrite").parquet(rejects_dir)
        return written(medals, "page-medals", out_dir)
    finally:
        classified.unpersist()


def build_medals_from_pages(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, rejects_dir: str | None = None
) -> DataFrame:
    """Whole extraction: newest stored page per key in, medals table and quarantine written."""
    pages = latest_pages(load(spark, tables_dir, "site_pages"), ["discipline"])
    return write_medals_from_pages(pages, load(spark, tables_dir, "sport_codes"), out_dir, rejects_dir)


def rejected_result_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine of left-out candidate rows with their reason, written."""
    return written(extract.rejected_rows(classified_rows(spark, tables_dir)), "rejected-rows", out_dir)

def extract_awards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per winner of the stored result pages."""
    return extract.awards_from_podiums(extract.podiums(classified_rows(spark, tables_dir)))

def awards_of_changed_layouts(pages: DataFrame, awards: DataFrame, sports: DataFrame) -> DataFrame:
    """Awards of result pages in unknown layouts, learned from the pages marked as ``example``.

    ``pages`` has ``group`` (pages of one layout), ``page_key``, ``html`` and ``example``;
    ``awards`` holds the known awards, of which only those of example pages are used.
    """
    pages = cut_lineage(pages)
    examples = pages.where("example")
    records = cut_lineage(layouts.record_rule(examples))
    found = cut_lineage(layouts.read_records(pages, records))
    keys = examples.select("page_key")
    rules = cut_lineage(layouts.learn_layouts(found.join(keys, "page_key", "left_semi"), awards.join(keys, "page_key", "left_semi")))
    rows = extract.awards_from_podiums(layouts.read_podiums(found, rules, sports)).drop("row_pos")
    return rows.join(pages.select("page_key", "example"), "page_key")


def extract_podiums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lossless podium rows of the stored result pages."""
    return extract.podiums(classified_rows(spark, tables_dir))

def unknown_sport_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sport codes in result links that the sport dimension lacks."""
    return extract.unknown_sport_codes(classified_rows(spark, tables_dir))

def event_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Editions found on more than one stored page."""
    return extract.event_key_collisions(page_medals(spark, tables_dir))

def common_podiums_from_pages(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent nation podiums of the page-derived medals."""
    return ranking.common_podiums(page_medals(spark, tables_dir), NATION_COLUMNS, k)

def discipline_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disciplines seen on crawled pages with their editions, pages and hosts."""
    return extract.discipline_catalog(page_medals(spark, tables_dir))

def crawl_sport_links(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sport links of the stored seed pages, written as a links table."""
    seeds = latest_pages(load(spark, tables_dir, "site_pages"), ["seed"])
    return written(crawl.sport_links(seeds), "sport-links", out_dir)

def crawl_discipline_links(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Discipline links of the stored sport pages, written as a links table."""
    sports = latest_pages(load(spark, tables_dir, "site_pages"), ["sport"])
    return written(crawl.discipline_links(sports), "discipline-links", out_dir)

def pending_page_fetches(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Discovered pages not yet stored, written as the pending list.

    Everything is derived from the stored fetches, so after a stop the job is
    simply rerun on the page store and lists exactly what is still missing.
    """
    pages = load(spark, tables_dir, "site_pages")
    pending = crawl.pending_fetches(crawl.all_links(pages), crawl.stored_keys(pages))
    return written(pending, "pending-fetches", out_dir)

def crawl_reachability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth of each stored page reachable from the stored seed pages."""
    return crawl.reachability(load(spark, tables_dir, "site_pages"))

def crawl_fetch_priority(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pending pages with the weight of the links that lead to them, written as the fetch list."""
    pages = load(spark, tables_dir, "site_pages")
    pending = crawl.pending_fetches(crawl.all_links(pages), crawl.stored_keys(pages))
    weights = priority.link_weights(*priority.link_graph(pages))
    weighed = pending.withColumn("node", priority.page_node(F.col("page_key"))).join(weights, "node", "left")
    return written(weighed.select("page_key", "url", "kind", "weight"), "fetch-list", out_dir)


def page_refetch_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each stored page is outdated, from the changes that earlier refetches found."""
    return priority.refetch_priority(load(spark, tables_dir, "site_pages"))


def athlete_register(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Athletes by their links on the stored result pages, written as a register."""
    pages = latest_pages(load(spark, tables_dir, "site_pages"), ["discipline"])
    classified = extract.classify_rows(pages, load(spark, tables_dir, "sport_codes"), winner=linked_winner)
    awards = extract.awards_from_podiums(extract.podiums(classified))
    return written(athletes.athlete_register(awards), "athlete-register", out_dir)


def page_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refetches whose content changed."""
    return crawl.page_changes(load(spark, tables_dir, "site_pages"))

def medal_revision_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every medal row that a result page has ever shown, with the period in which it stood."""
    fetches = successful(load(spark, tables_dir, "site_pages")).where("kind = 'discipline'")
    # The extraction carries its page key along unread, so here a key names one fetch.
    keyed = fetches.select(F.struct("page_key", "fetched_at", "fetch_id").alias("page_key"), "html")
    medals = extract.medals_from_podiums(extract.podiums(extract.classify_rows(keyed, load(spark, tables_dir, "sport_codes"))))
    shown = medals.select(F.col("page_key").alias("fetch"), *MEDAL_COLUMNS)
    return written(standing_periods(shown, fetches), "medal-revisions", out_dir)


def search_change_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Medal rows matching a saved search that have appeared on result pages, or vanished from them, since it was saved."""
    return alerts.search_changes(medal_revision_history(spark, tables_dir), load(spark, tables_dir, "saved_searches"))


def podium_ranking_history(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ranking of the ``k`` most frequent nation podiums as it stood after each day of the crawl.

    A refetched page takes back what its earlier version had counted. Only the last
    version of a day is parsed, and only counts per page version are carried on.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("fetched_at") / 86_400_000_000).cast("int"))
    fetches = successful(load(spark, tables_dir, "site_pages")).where("kind = 'discipline'").withColumn("day", day)
    newest_first = Window.partitionBy("page_key", "day").orderBy(F.desc("fetched_at"), F.desc("fetch_id"))
    last = fetches.withColumn("n", F.row_number().over(newest_first)).where("n = 1")
    next_day = F.lead("day").over(Window.partitionBy("page_key").orderBy("day"))
    versions = last.select(F.struct("page_key", "day", next_day.alias("next_day")).alias("page_key"), "html")
    medals = extract.medals_from_podiums(extract.podiums(extract.classify_rows(versions, load(spark, tables_dir, "sport_codes"))))
    counts = medals.groupBy("page_key.day", "page_key.next_day", *NATION_COLUMNS).agg(F.count("*").alias("n"))
    signed = F.array(F.struct("day", F.col("n").alias("change")), F.struct(F.col("next_day").alias("day"), (-F.col("n")).alias("change")))
    changes = counts.select(*NATION_COLUMNS, F.inline(signed)).where("day IS NOT NULL")
    return ranking.daily_top_counts(ranking.running_counts(changes, NATION_COLUMNS), fetches.select("day").distinct(), NATION_COLUMNS, k)


def crawl_coverage_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host: links found, pages stored, result rows kept and rejected.

    All six measures are tagged rows of one union, counted in one aggregation,
    so the job shuffles once however many measures there are.
    """
    pages = load(spark, tables_dir, "site_pages")
    latest = latest_pages(pages)
    seeds = latest.filter(F.col("kind") == "seed")
    sports = latest.filter(F.col("kind") == "sport")
    classified = extract.classify_rows(latest.filter(F.col("kind") == "discipline"), load(spark, tables_dir, "sport_codes"))

    def tagged(df: DataFrame, key: str, measure: str) -> DataFrame:
        return df.select(host_of(F.col(key)).alias("host"), F.lit(measure).alias("measure"))

    parts = [
        pages.select(host_of(F.col("page_key")).alias("host"), F.lit(None).cast("string").alias("measure")),
        tagged(crawl.sport_links(seeds), "source_key", "seed_links"),
        tagged(sports, "page_key", "sport_pages"),
        tagged(crawl.discipline_links(sports), "source_key", "discipline_links"),
        tagged(latest.filter(F.col("kind") == "discipline"), "page_key", "discipline_pages"),
        tagged(classified.filter(F.col("reason").isNull()), "page_key", "result_rows"),
        tagged(classified.filter(F.col("reason").isNotNull()), "page_key", "rejected"),
    ]
    tall = parts[0]
    for p in parts[1:]:
        tall = tall.unionByName(p)
    measures = ["seed_links", "sport_pages", "discipline_links", "discipline_pages", "result_rows", "rejected"]
    return tall.groupBy("host").agg(*[F.count(F.when(F.col("measure") == m, 1)).alias(m) for m in measures])
