"""Crawl bookkeeping over stored pages: links, frontier, reachability, changes.

The crawl itself (HTTP) is outside Spark; these jobs decide what to fetch
and what was found, over a table of stored fetches that may be arbitrarily
large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medalgrid.functions.markup import DEFAULT_LAYOUT, Layout, after_first, drop_last_char, text_before
from medalgrid.functions.text import host_of
from medalgrid.operators.pages import latest_pages, successful
from medalgrid.session import cut_lineage

LINK_COLUMNS = ["source_key", "pos", "href", "url", "page_key"]


def _links(pages: DataFrame, kept: F.Column) -> DataFrame:
    return pages.select(
        F.col("page_key").alias("source_key"),
        host_of(F.col("page_key")).alias("_host"),
        F.posexplode(kept).alias("_i", "_piece"),
    )


def sport_links(seed_pages: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Sport-page links of seed pages: first 20 characters of each link cell.

    Season index links are dropped before numbering, so ``pos`` counts the
    remaining links of the page from 1.
    """
    pieces = after_first(F.col("html"), layout.link_cell)
    season = layout.season_links
    kept = F.filter(pieces, lambda x: ~(x.startswith(season[0]) | x.startswith(season[1])))
    links = _links(seed_pages, kept)
    href = F.left(F.col("_piece"), F.lit(layout.sport_href_length))
    return links.select(
        "source_key",
        (F.col("_i") + 1).cast("int").alias("pos"),
        href.alias("href"),
        F.concat(F.lit("http://"), F.col("_host"), href).alias("url"),
        F.concat(F.col("_host"), F.lit("/"), F.replace(href, F.lit("/"), F.lit("")), F.lit(".html")).alias("page_key"),
    )


def discipline_links(sport_pages: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Discipline-page links of sport pages: link cells under the sports section.

    The link is the cell text before its first '>' without the closing quote;
    its cache key drops the slashes and the last character.
    """
    pieces = after_first(F.col("html"), layout.link_cell)
    kept = F.filter(pieces, lambda x: x.startswith(layout.discipline_prefix))
    links = _links(sport_pages, kept)
    href = drop_last_char(text_before(F.col("_piece"), ">"))
    return links.select(
        "source_key",
        (F.col("_i") + 1).cast("int").alias("pos"),
        href.alias("href"),
        F.concat(F.lit("http://"), F.col("_host"), href).alias("url"),
        F.concat(F.col("_host"), F.lit("/"), drop_last_char(F.replace(href, F.lit("/"), F.lit("")))).alias("page_key"),
    )


def all_links(site_pages: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Links of the stored seed and sport pages, tagged with the kind of page they lead to."""
    latest = latest_pages(site_pages, ["seed", "sport"])
    seeds = latest.filter(F.col("kind") == "seed")
    sports = latest.filter(F.col("kind") == "sport")
    return sport_links(seeds, layout).withColumn("kind", F.lit("sport")).unionByName(
        discipline_links(sports, layout).withColumn("kind", F.lit("discipline"))
    )


def stored_keys(site_pages: DataFrame) -> DataFrame:
    """Page keys with at least one successful fetch."""
    return successful(site_pages).select("page_key").distinct()


def pending_fetches(links: DataFrame, stored: DataFrame) -> DataFrame:
    """Linked page keys without a stored page: key, smallest url, kind.

    A key linked both as a sport and as a discipline page is a sport page.
    The anti-join only moves keys, never html.
    """
    targets = links.groupBy("page_key").agg(
        F.min("url").alias("url"),
        F.when(F.max(F.col("kind") == "sport"), "sport").otherwise("discipline").alias("kind"),
    )
    return targets.join(stored, "page_key", "left_anti")


def reachability(site_pages: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Depth of every stored page reachable from the stored seed pages.

    A level-synchronous breadth-first search: each level joins the frontier
    with the link table, keeps stored pages not seen before and is
    checkpointed to the shared folder, so lineage stays short and a lost
    executor only repeats one level.  Every level adds pages not seen
    before, so the search ends after at most as many levels as there are
    stored pages.
    """
    stored = latest_pages(site_pages).select("page_key", "kind")
    seeds = stored.filter(F.col("kind") == "seed")
    sport = sport_links(latest_pages(site_pages, ["seed"]), layout)
    disc = discipline_links(latest_pages(site_pages, ["sport"]), layout)
    edges = cut_lineage(
        sport.select("source_key", F.col("page_key").alias("target"))
        .unionByName(disc.select("source_key", F.col("page_key").alias("target")))
        .distinct()
    )
    stored = cut_lineage(stored)
    frontier = cut_lineage(seeds.select("page_key", F.lit(0).alias("depth")))
    levels = [frontier]
    depth = 0
    while True:
        depth += 1
        seen = levels[0].select("page_key")
        for lv in levels[1:]:
            seen = seen.unionByName(lv.select("page_key"))
        nxt = cut_lineage(
            frontier.join(edges, frontier["page_key"] == edges["source_key"])
            .select(F.col("target").alias("page_key"))
            .distinct()
            .join(stored.select("page_key"), "page_key")
            .join(seen, "page_key", "left_anti")
            .select("page_key", F.lit(depth).alias("depth"))
        )
        if nxt.isEmpty():
            break
        levels.append(nxt)
        frontier = nxt
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out.join(stored, "page_key").select("page_key", F.col("depth").cast("int"), "kind")


def refetches(site_pages: DataFrame, bucket_hours: int = 1) -> DataFrame:
    """Successful refetches with the previous successful fetch and whether the html ``changed``.

    Only a SHA-256 digest and the length of each page travel through the
    shuffles, not the html; equal digests and lengths stand for equal text.
    A page fetched very often must not land in one task, so fetches are
    ordered within (page, time bucket of ``bucket_hours``) first; the first
    fetch of each bucket is then compared with the last fetch of the page's
    previous non-empty bucket, which a second, small window over one row per
    page and bucket finds.
    """
    ok = successful(site_pages).select(
        "page_key", "kind", "fetch_id", "fetched_at",
        F.struct(F.sha2(F.col("html"), 256).alias("d"), F.length("html").alias("n")).alias("_c"),
        F.floor(F.unix_micros("fetched_at") / F.lit(bucket_hours * 3_600_000_000)).alias("_bucket"),
    )
    in_bucket = Window.partitionBy("page_key", "_bucket").orderBy("fetched_at", "fetch_id")
    rows = ok.select(
        "*",
        F.lag(F.struct("fetch_id", "fetched_at", "_c")).over(in_bucket).alias("_before"),
    )
    version = F.struct("fetched_at", "fetch_id")
    buckets = ok.groupBy("page_key", "_bucket").agg(
        F.max_by(F.struct("fetch_id", "fetched_at", "_c"), version).alias("_last")
    )
    by_bucket = Window.partitionBy("page_key").orderBy("_bucket")
    before = buckets.select("page_key", "_bucket", F.lag("_last").over(by_bucket).alias("_prev_last"))
    joined = rows.join(before, ["page_key", "_bucket"])
    paired = joined.withColumn("_previous", F.coalesce("_before", "_prev_last")).filter(F.col("_previous").isNotNull())
    return paired.select(
        "page_key", "kind", "fetch_id", "fetched_at",
        F.col("_previous.fetch_id").alias("previous_fetch_id"),
        F.col("_previous.fetched_at").alias("previous_fetched_at"),
        (F.col("_c") != F.col("_previous._c")).alias("changed"),
    )


def page_changes(site_pages: DataFrame, bucket_hours: int = 1) -> DataFrame:
    """Successful refetches whose html differs from the previous successful fetch."""
    return refetches(site_pages, bucket_hours).filter("changed").select("page_key", "fetch_id", "fetched_at", "previous_fetch_id")
