"""A register of athletes, identified by the links on result pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medalgrid.session import cut_lineage

EDITION = ["Year", "Sport", "Discipline"]


def count_namesakes(register: DataFrame) -> DataFrame:
    """``link`` and ``namesakes``, the number of other links that share a name with it.

    ``register`` has ``link`` and ``names``. Links with the same names are counted, not
    paired, so a name that very many athletes share stays one row.
    """
    spellings = register.groupBy("names").agg(F.count("*").alias("links"))
    single = spellings.where("size(names) = 1").select(F.col("names")[0].alias("name"), "links")
    several = spellings.where("size(names) > 1").select("names", "links", F.explode("names").alias("name"))
    # A name's athletes: those with no other name, and those who have it among several.
    sharing = several.select("name", "links").unionByName(single).groupBy("name").agg(F.sum("links").alias("found"))
    for_single = single.join(sharing, "name").select(F.array("name").alias("names"), "found")
    # Athletes with several names may meet another one under two of them, who still counts once.
    other = several.select(F.col("names").alias("other"), F.col("links").alias("found"), "name")
    met = several.select("names", "name").join(other, "name").select("names", "other", "found").distinct()
    alone = several.select("names", "name").join(single.withColumnRenamed("links", "found"), "name").select("names", "found")
    for_several = met.select("names", "found").unionByName(alone).groupBy("names").agg(F.sum("found").alias("found"))
    found = for_single.unionByName(for_several)
    return register.join(found, "names").select("link", (F.col("found") - 1).alias("namesakes"))


def athlete_register(awards: DataFrame) -> DataFrame:
    """One row per athlete link: spellings, nations, medals, years and namesakes.

    ``awards`` has one row per winner with its ``link`` (null for teams, which are left
    out). An edition shown on several pages counts once.
    """
    athletes = awards.where(F.col("link").isNotNull())
    medals = [F.count_distinct(F.when(F.col("place") == place, F.struct(*EDITION))).alias(name) for place, name in ((1, "gold"), (2, "silver"), (3, "bronze"))]
    register = cut_lineage(athletes.groupBy("link").agg(
        F.sort_array(F.collect_set("medalist")).alias("names"),
        F.sort_array(F.collect_set("nation")).alias("nations"),
        *medals,
        F.min("Year").alias("first_year"),
        F.max("Year").alias("last_year"),
    ))
    return register.join(count_namesakes(register), "link")
