"""What the crawler should fetch next: pending pages by link weight, stored pages by likely change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medalgrid.functions.text import host_of
from medalgrid.operators.crawl import refetches
from medalgrid.operators.pages import latest_pages, successful
from medalgrid.session import cut_lineage

#: The share of a page's weight that its links pass on.
PASSED_ON = 0.85
SEED_PATH = "/olympics/sports/"
DAY_MICROS = 86_400_000_000


def _node(host: Column, path: Column) -> Column:
    return F.concat(host, F.lit("/"), F.regexp_replace(F.replace(path, F.lit("/"), F.lit("")), r"\.html\z", ""))


def page_node(page_key: Column) -> Column:
    """The link graph's name for a stored page: its key without the file ending."""
    return F.regexp_replace(page_key, r"\.html?\z", "")


def link_graph(site_pages: DataFrame, seed_path: str = SEED_PATH) -> tuple[DataFrame, DataFrame]:
    """``node`` of every stored or linked page, and the distinct links ``source``, ``target`` between them."""
    pages = latest_pages(site_pages)
    host = host_of(F.col("page_key"))
    own = F.when(F.col("kind") == "seed", _node(host, F.lit(seed_path))).otherwise(page_node(F.col("page_key")))
    hrefs = F.array_distinct(F.regexp_extract_all("html", F.lit('href="(/[^"]*)"'), F.lit(1)))
    found = cut_lineage(pages.select(own.alias("source"), F.explode_outer(hrefs).alias("href"), host.alias("host")).select(
        "source", _node(F.col("host"), F.col("href")).alias("target")
    ).distinct())
    nodes = found.select(F.col("source").alias("node")).unionByName(found.select(F.col("target").alias("node"))).where("node IS NOT NULL").distinct()
    return nodes, found.where("source <> target")


def link_weights(nodes: DataFrame, links: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """``node`` and ``weight``: how often a reader who follows random links, and now and then starts anew, is there.

    All weights sum to 1. What pages without links pass on is spread evenly, just like the
    fresh starts, so both only scale the result: weights are worked out with a start of 1
    for each node and divided by their sum at the end. Only nodes that have links take part
    in the rounds; the others get theirs in one last step.
    """
    leaving = links.groupBy("source").agg(F.count("*").alias("n"))
    shares = cut_lineage(links.join(leaving, "source").select("source", "target", (F.lit(PASSED_ON) / F.col("n")).alias("share")))
    linking = leaving.select(F.col("source").alias("node"))
    inner = cut_lineage(shares.join(linking.withColumnRenamed("node", "target"), "target", "left_semi"))

    def passed(edges: DataFrame, weights: DataFrame) -> DataFrame:
        sent = edges.join(weights.withColumnRenamed("node", "source"), "source")
        return sent.groupBy(F.col("target").alias("node")).agg(F.sum(F.col("share") * F.col("weight")).alias("received"))

    weights = cut_lineage(linking.withColumn("weight", F.lit(1.0)))
    moved = 1.0
    while moved > tolerance:
        after = 1 + F.coalesce("received", F.lit(0.0))
        step = cut_lineage(weights.join(passed(inner, weights), "node", "left").select("node", after.alias("weight"), (F.abs(after - F.col("weight")) / after).alias("moved")))
        moved = step.agg(F.max("moved")).first()[0] or 0.0
        weights = step.drop("moved")
    full = cut_lineage(nodes.join(passed(shares, weights), "node", "left").select("node", (1 + F.coalesce("received", F.lit(0.0))).alias("weight")))
    total = full.agg(F.sum("weight")).first()[0]
    return full.withColumn("weight", F.col("weight") / F.lit(total))


def change_rates(intervals: DataFrame, keys: list[str], tolerance: float = 1e-10) -> DataFrame:
    """Per group, the changes a day that make its refetches most likely.

    ``intervals`` has the group's ``keys``, ``days`` > 0 between two visits and whether the
    page ``changed``; several changes between two visits look like one. Returns
    ``intervals``, ``changes`` and ``rate``, which is null where every interval changed.

    The best rate makes the sum of days / (exp(rate * days) - 1) over changed intervals
    equal the days without change. Newton's method on its logarithm starts below the
    solution and rises to it, for all groups at once.
    """
    same = F.when(~F.col("changed"), F.col("days")).otherwise(0.0)
    groups = cut_lineage(intervals.groupBy(*keys).agg(
        F.count("*").alias("intervals"), F.count_if("changed").alias("changes"), F.sum(same).alias("same"), F.sum("days").alias("all")
    ))
    changed = cut_lineage(intervals.where("changed").groupBy(*keys, "days").agg(F.count("*").alias("n")))
    mixed = groups.where("changes BETWEEN 1 AND intervals - 1")
    rates = cut_lineage(mixed.select(*keys, "same", (2 * F.col("changes") / (F.col("same") + F.col("all"))).alias("rate")))
    moved = 1.0
    while moved > tolerance:
        grown = F.expm1(F.col("rate") * F.col("days"))
        slope = F.col("days") * F.col("days") * (1 + 1 / grown) / grown
        sums = changed.join(rates, keys).groupBy(*keys, "same", "rate").agg(
            F.sum(F.col("n") * F.col("days") / grown).alias("value"), F.sum(F.col("n") * slope).alias("slope")
        )
        rise = F.ln(F.col("value") / F.col("same")) * F.col("value") / F.col("slope")
        step = cut_lineage(sums.select(*keys, "same", (F.col("rate") + rise).alias("rate"), (F.abs(rise) / F.col("rate")).alias("moved")))
        moved = step.agg(F.max("moved")).first()[0] or 0.0
        rates = step.drop("moved")
    return groups.join(rates.drop("same"), keys, "left").select(
        *keys, "intervals", "changes", F.when(F.col("changes") == 0, 0.0).otherwise(F.col("rate")).alias("rate")
    )


def refetch_priority(site_pages: DataFrame) -> DataFrame:
    """Each stored page with the chance that it has changed since its last visit.

    Pages of one host and kind share a change rate, learned from all their refetches.
    Age counts up to the newest fetch of the table. ``outdated`` is null where nothing was
    ever refetched, and 1 for pages of any age where every refetch found a change.
    """
    group = ["host", "kind"]
    micros = F.unix_micros("fetched_at") - F.unix_micros("previous_fetched_at")
    intervals = refetches(site_pages).select(host_of(F.col("page_key")).alias("host"), "kind", (micros / DAY_MICROS).alias("days"), "changed").where("days > 0")
    rates = change_rates(intervals, group)
    last = successful(site_pages).groupBy("page_key").agg(F.max(F.struct("fetched_at", "fetch_id", "kind")).alias("last"))
    newest = site_pages.agg(F.max(F.unix_micros("fetched_at"))).first()[0]
    age = (F.lit(newest) - F.unix_micros("last_fetched_at")) / DAY_MICROS
    outdated = (
        F.when(F.col("changes") == F.col("intervals"), F.when(age > 0, 1.0).otherwise(0.0))
        .otherwise(-F.expm1(-F.col("rate") * age))
    )
    pages = last.select("page_key", F.col("last.fetched_at").alias("last_fetched_at"), host_of(F.col("page_key")).alias("host"), "last.kind")
    return pages.join(rates, group, "left").select(
        "page_key", "last_fetched_at",
        F.coalesce("intervals", F.lit(0)).alias("intervals"), F.coalesce("changes", F.lit(0)).alias("changes"),
        "rate", outdated.alias("outdated"),
    )
