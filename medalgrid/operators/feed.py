"""Analytics over the one-row-per-winner results feed.

Most reports start from *clean awards*: identical re-delivered rows counted
once and rows without a valid place (1, 2 or 3) dropped.  The filter runs
before the de-duplication so the shuffle only carries rows that count.
Aggregations run partially in every task first, so the nation that holds a
tenth of the feed is summed where it is read, not in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medalgrid.functions.text import TIE_SEPARATOR
from medalgrid.schema import MEDALIST_COLUMNS, NATION_COLUMNS

PLACES = (1, 2, 3)


def valid_place() -> F.Column:
    return F.col("place").between(1, 3)


def clean_awards(awards: DataFrame) -> DataFrame:
    """Distinct feed rows with a place of 1, 2 or 3."""
    return awards.filter(valid_place()).dropDuplicates()


def _medal_counts() -> list[F.Column]:
    return [
        F.count(F.when(F.col("place") == 1, 1)).alias("gold"),
        F.count(F.when(F.col("place") == 2, 1)).alias("silver"),
        F.count(F.when(F.col("place") == 3, 1)).alias("bronze"),
    ]


def nation_medal_table(clean: DataFrame) -> DataFrame:
    """Gold, silver, bronze and total medals per nation; each winner row is one medal."""
    return (
        clean.filter(F.col("nation").isNotNull())
        .groupBy("nation")
        .agg(*_medal_counts())
        .withColumn("total", F.col("gold") + F.col("silver") + F.col("bronze"))
    )


def medalist_summary(clean: DataFrame) -> DataFrame:
    """Career summary per athlete or team: events, medals, year span, nations."""
    return (
        clean.filter(F.col("medalist").isNotNull())
        .groupBy("medalist")
        .agg(
            F.countDistinct("event_id").alias("events"),
            *_medal_counts(),
            F.min("Year").alias("first_year"),
            F.max("Year").alias("last_year"),
            F.countDistinct("nation").alias("nations"),
        )
    )


def nation_podium_pairs(awards: DataFrame) -> DataFrame:
    """Events shared by every unordered pair of distinct nations.

    Works on the distinct (event, nation) pairs, so an event contributes at
    most one row per nation however many winners it lists; the self-join then
    pairs nations within an event, which is exactly the requested output.
    """
    en = (
        awards.filter(valid_place() & F.col("nation").isNotNull())
        .select("event_id", "nation")
        .distinct()
    )
    a = en.select("event_id", F.col("nation").alias("nation_a"))
    b = en.select("event_id", F.col("nation").alias("nation_b")).hint("shuffle_hash")
    return (
        a.join(b, "event_id")
        .filter(F.col("nation_a") < F.col("nation_b"))
        .groupBy("nation_a", "nation_b")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def repeat_champions(clean: DataFrame) -> DataFrame:
    """Gold medalists of consecutive editions of the same discipline.

    Editions are numbered per (Sport, Discipline); runs of consecutive numbers
    are found as gaps-and-islands (edition number minus the row number of the
    medalist's golds), and the longest run, earliest first, is reported.
    """
    event = ["Sport", "Discipline"]
    editions = (
        clean.filter(F.col("Year").isNotNull())
        .select(*event, "Year")
        .distinct()
        .withColumn("edition", F.row_number().over(Window.partitionBy(*event).orderBy("Year")))
    )
    golds = (
        clean.filter((F.col("place") == 1) & F.col("medalist").isNotNull() & F.col("Year").isNotNull())
        .select(*event, "medalist", "Year")
        .distinct()
        .join(editions, [*event, "Year"])
    )
    who = [*event, "medalist"]
    islands = golds.withColumn(
        "island", F.col("edition") - F.row_number().over(Window.partitionBy(*who).orderBy("edition"))
    )
    runs = islands.groupBy(*who, "island").agg(
        F.count(F.lit(1)).cast("int").alias("streak"), F.min("Year").alias("first_year")
    )
    best = runs.groupBy(*who).agg(
        F.max("streak").alias("streak"),
        F.max_by("first_year", F.struct(F.col("streak"), -F.col("first_year"))).alias("first_year"),
    )
    return best.filter(F.col("streak") >= 2)


def first_medal_year_by_nation(clean: DataFrame) -> DataFrame:
    """First and last medal year and first gold year per nation."""
    return (
        clean.filter(F.col("nation").isNotNull() & F.col("Year").isNotNull())
        .groupBy("nation")
        .agg(
            F.min("Year").alias("first_year"),
            F.max("Year").alias("last_year"),
            F.min(F.when(F.col("place") == 1, F.col("Year"))).alias("first_gold_year"),
        )
    )


def medal_rollup_sport_nation(clean: DataFrame) -> DataFrame:
    """Medals per (Sport, nation), per Sport and overall in one ROLLUP.

    The grouping id, not a null test, tells the levels apart, so a null
    nation stays a value of its own.
    """
    g = clean.rollup("Sport", "nation").agg(
        F.count(F.lit(1)).alias("medals"), F.grouping_id().alias("_g")
    )
    level = (
        F.when(F.col("_g") == 0, "sport_nation").when(F.col("_g") == 1, "sport").otherwise("all")
    )
    return g.select(level.alias("level"), "Sport", "nation", "medals")


def yearly_medal_ranking(clean: DataFrame) -> DataFrame:
    """Each year's medal table ranked by golds, then silvers, then bronzes."""
    counts = (
        clean.filter(F.col("Year").isNotNull() & F.col("nation").isNotNull())
        .groupBy("Year", "nation")
        .agg(*_medal_counts())
    )
    w = Window.partitionBy("Year").orderBy(F.col("gold").desc(), F.col("silver").desc(), F.col("bronze").desc())
    return counts.withColumn("rank", F.rank().over(w).cast("int"))


def medalist_nation_changes(clean: DataFrame) -> DataFrame:
    """Athletes or teams recorded under two or more nations."""
    return (
        clean.filter(F.col("medalist").isNotNull())
        .groupBy("medalist")
        .agg(
            F.array_sort(F.collect_set("nation")).alias("nations"),
            F.countDistinct("event_id").alias("events"),
        )
        .filter(F.size("nations") >= 2)
    )


def top_medalists_per_nation(clean: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most decorated medalists of each nation, ties at the cut kept.

    A ``rank() <= n`` filter lets Spark keep each task's leaders per nation
    before the shuffle, so the largest nation is cut down early.
    """
    counts = (
        clean.filter(F.col("nation").isNotNull() & F.col("medalist").isNotNull())
        .groupBy("nation", "medalist")
        .agg(F.count(F.lit(1)).alias("medals"))
    )
    w = Window.partitionBy("nation").orderBy(F.col("medals").desc())
    return counts.withColumn("rank", F.rank().over(w).cast("int")).filter(F.col("rank") <= n)


def nation_share_by_decade(clean: DataFrame) -> DataFrame:
    """Each nation's share of the medals of a decade."""
    counts = (
        clean.filter(F.col("Year").isNotNull() & F.col("nation").isNotNull())
        .withColumn("decade", (F.col("Year") - F.col("Year") % 10).cast("int"))
        .groupBy("decade", "nation")
        .agg(F.count(F.lit(1)).alias("medals"))
    )
    total = F.sum("medals").over(Window.partitionBy("decade"))
    return counts.withColumn("share", F.col("medals") / total)


def tie_and_vacancy_report(awards: DataFrame) -> DataFrame:
    """Events with a shared place or a place nobody received.

    Rows without a valid place still make their event known, so an event
    whose rows were all invalid reports all three places missing.
    """
    d = awards.dropDuplicates()
    per_event = d.groupBy("event_id").agg(
        *[F.count(F.when(F.col("place") == p, 1)).alias(f"_c{p}") for p in PLACES]
    )
    counts = F.array(*[F.col(f"_c{p}") for p in PLACES])
    places = F.array(*[F.lit(p) for p in PLACES])
    tied = F.filter(places, lambda p: F.element_at(counts, p) >= 2)
    missing = F.filter(places, lambda p: F.element_at(counts, p) == 0)
    return (
        per_event.select("event_id", tied.alias("tied_places"), missing.alias("missing_places"))
        .filter((F.size("tied_places") > 0) | (F.size("missing_places") > 0))
    )


def late_arrivals(awards: DataFrame, hours: float = 24.0) -> DataFrame:
    """Distinct feed rows that arrived more than ``hours`` after their event's first row.

    The first arrival per event is a partial aggregate joined back on
    event_id.  That table grows with the number of events, so it is joined
    by shuffle, never broadcast; adaptive execution splits a hot event of
    the large side across tasks.
    """
    d = awards.dropDuplicates()
    first = d.groupBy("event_id").agg(F.min("received_at").alias("_first")).hint("shuffle_hash")
    delay_us = F.unix_micros("received_at") - F.unix_micros("_first")
    return (
        d.join(first, "event_id")
        .filter(delay_us > F.lit(int(hours * 3_600_000_000)))
        .select(
            "event_id", "place", "tie_pos", "medalist", "nation", "received_at",
            (delay_us / F.lit(3_600_000_000.0)).alias("delay_hours"),
        )
    )


def event_slots(events: DataFrame) -> DataFrame:
    """Cut each event's sorted winners ``_w`` into the six slot columns.

    Names and nations are joined with '; ' separately but in the same order;
    null values are left out and a slot without any value is null.
    """

    def slot(place: int, field: str) -> F.Column:
        vals = F.filter(
            F.transform(F.filter("_w", lambda x: x["place"] == place), lambda x: x[field]),
            lambda v: v.isNotNull(),
        )
        return F.when(F.size(vals) > 0, F.array_join(vals, TIE_SEPARATOR))

    return events.select(
        "event_id", "Year", "Sport", "Discipline",
        *[slot(p, "medalist").alias(c) for p, c in zip(PLACES, MEDALIST_COLUMNS)],
        *[slot(p, "nation").alias(c) for p, c in zip(PLACES, NATION_COLUMNS)],
    )


def awards_to_medals(awards: DataFrame) -> DataFrame:
    """One nine-column medal row per event, ties joined with '; ', vacancies null.

    Winners of each event are gathered once and sorted by (place, tie_pos,
    medalist, nation) with nulls first; rows without a valid place keep
    their event but fill no slot.
    """
    d = awards.dropDuplicates()
    winner = F.when(valid_place(), F.struct("place", "tie_pos", "medalist", "nation"))
    ev = d.groupBy("event_id").agg(
        F.max("Year").alias("Year"),
        F.max("Sport").alias("Sport"),
        F.max("Discipline").alias("Discipline"),
        F.sort_array(F.collect_list(winner)).alias("_w"),
    )
    return event_slots(ev)


def approx_distinct_medalists_by_nation(awards: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct medalists per nation (relative error ``rsd``)."""
    return (
        awards.filter(F.col("nation").isNotNull())
        .groupBy("nation")
        .agg(F.approx_count_distinct("medalist", rsd).cast("bigint").alias("medalists"))
    )


def podium_mismatches(feed_medals: DataFrame, line_medals: DataFrame) -> DataFrame:
    """Editions whose podiums differ between two medal tables.

    Both tables are reduced to their distinct (Year, Sport, Discipline,
    podium) rows, tagged by side and counted once per key: one shuffle of
    distinct podiums, whatever the table sizes.  One row per edition key
    present on both sides whose podium sets differ.
    """
    key = ["Year", "Sport", "Discipline"]
    podium = F.struct(*MEDALIST_COLUMNS, *NATION_COLUMNS).alias("podium")
    a = feed_medals.select(*key, podium).distinct().withColumn("_feed", F.lit(True))
    b = line_medals.select(*key, podium).distinct().withColumn("_lines", F.lit(True))
    both = a.unionByName(b, allowMissingColumns=True).groupBy(*key, "podium").agg(
        F.max(F.coalesce("_feed", F.lit(False))).alias("_f"),
        F.max(F.coalesce("_lines", F.lit(False))).alias("_l"),
    )
    per_key = both.groupBy(*key).agg(
        F.count(F.when(F.col("_f"), 1)).alias("feed_versions"),
        F.count(F.when(F.col("_l"), 1)).alias("lines_versions"),
        F.count(F.when(F.col("_f") & F.col("_l"), 1)).alias("shared_versions"),
    )
    return per_key.filter(
        (F.col("feed_versions") > 0) & (F.col("lines_versions") > 0)
        & ((F.col("shared_versions") < F.col("feed_versions")) | (F.col("shared_versions") < F.col("lines_versions")))
    )
