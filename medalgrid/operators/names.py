"""Spelling variants of nations and medalists across the feed, the lines and the pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medalgrid.functions.names import canonical_nation, identity_key, nation_key


def nation_name_variants(values: DataFrame) -> DataFrame:
    """Exact nation spellings that share a canonical form with another spelling.

    ``values`` has one column ``nation`` with one row per occurrence.  The
    occurrences are counted per exact spelling first, so the Python
    normalisation runs once per spelling, not per row.
    """
    per_value = values.groupBy("nation").agg(F.count(F.lit(1)).alias("occurrences"))
    canon = per_value.withColumn("canonical", canonical_nation(F.col("nation")))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("canonical"))
    return (
        canon.withColumn("_n", spellings)
        .filter(F.col("_n") >= 2)
        .select("nation", "canonical", "occurrences")
    )


def medalist_identities(names: DataFrame, min_spellings: int = 2) -> DataFrame:
    """Group differently written medalist names into identities.

    ``names`` has ``medalist``, ``nation`` and ``source`` columns, one row
    per occurrence.  Each distinct spelling gets an identity key (entities
    decoded, accents dropped, case folded, words sorted); spellings that
    share a key and a nation, however that is spelt, are one athlete or team.  Output, per spelling of an
    identity with at least ``min_spellings`` spellings: the spelling, the
    key, the identity's preferred spelling (its most frequent, ties by code
    point), the number of spellings, this spelling's occurrences and
    sources, and the spellings of the identity's nation. Namesakes of two
    nations are two identities, and so is a person who changed nation.
    """
    per_spelling = names.filter(F.col("medalist").isNotNull()).groupBy("medalist", "nation").agg(
        F.count(F.lit(1)).alias("occurrences"), F.collect_set("source").alias("sources")
    )
    by_nation = per_spelling.withColumn("_nation", nation_key(F.col("nation"))).groupBy("medalist", "_nation").agg(
        F.sum("occurrences").alias("occurrences"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("sources")))).alias("sources"),
        F.collect_set("nation").alias("_nations"),
    )
    keyed = by_nation.withColumn("identity", identity_key(F.col("medalist"))).filter(F.col("identity") != "")
    w = Window.partitionBy("identity", "_nation")
    best = F.first("medalist").over(w.orderBy(F.col("occurrences").desc(), F.col("medalist")))
    nations = F.array_sort(F.array_distinct(F.flatten(F.collect_list("_nations").over(w))))
    return (
        keyed.withColumn("spellings", F.count(F.lit(1)).over(w))
        .withColumn("preferred", best)
        .withColumn("nations", nations)
        .filter(F.col("spellings") >= min_spellings)
        .select("medalist", "identity", "preferred", "spellings", "occurrences", "sources", "nations")
    )


def nation_identities(values: DataFrame, min_spellings: int = 2) -> DataFrame:
    """Group nation spellings (entities, accents, case, spacing) into one nation key.

    ``values`` has ``nation`` and ``source`` columns, one row per occurrence.
    Output, per spelling of a key with at least ``min_spellings`` spellings:
    the spelling, the key, the key's preferred spelling (most frequent, ties
    by code point), the number of spellings, and this spelling's occurrences
    and sources.
    """
    per_spelling = values.filter(F.col("nation").isNotNull()).groupBy("nation").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.sort_array(F.collect_set("source")).alias("sources"),
    )
    keyed = per_spelling.withColumn("identity", nation_key(F.col("nation"))).filter(F.col("identity") != "")
    w = Window.partitionBy("identity")
    best = F.first("nation").over(w.orderBy(F.col("occurrences").desc(), F.col("nation")))
    return (
        keyed.withColumn("spellings", F.count(F.lit(1)).over(w))
        .withColumn("preferred", best)
        .filter(F.col("spellings") >= min_spellings)
        .select("nation", "identity", "preferred", "spellings", "occurrences", "sources")
    )


def sport_name_variants(values: DataFrame, sports: DataFrame) -> DataFrame:
    """Sport values that are not names of the sport dimension, mapped where possible.

    ``values`` has one ``Sport`` column, one row per occurrence.  A value
    maps to a dimension name when it equals a code (``how`` = 'code'), or
    else equals a name ignoring case and surrounding spaces ('case'); other
    values keep a null ``name`` ('unmatched').  The dimension is small and
    joined by broadcast after a size check.
    """
    from medalgrid.session import broadcast_if_small

    per_value = values.filter(F.col("Sport").isNotNull()).groupBy("Sport").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    dim = broadcast_if_small(sports.select("code", "name"), 100_000)
    exact = dim.select(F.col("name").alias("Sport"), F.lit(True).alias("_is_name"))
    by_code = dim.select(F.col("code").alias("Sport"), F.col("name").alias("_by_code"))
    by_case = dim.select(F.lower(F.trim(F.col("name"))).alias("_k"), F.col("name").alias("_by_case"))
    out = (
        per_value.join(exact, "Sport", "left").filter(F.col("_is_name").isNull())
        .join(by_code, "Sport", "left")
        .withColumn("_k", F.lower(F.trim(F.col("Sport"))))
        .join(by_case, "_k", "left")
    )
    name = F.coalesce("_by_code", "_by_case")
    how = F.when(F.col("_by_code").isNotNull(), "code").when(F.col("_by_case").isNotNull(), "case").otherwise("unmatched")
    return out.select("Sport", "occurrences", name.alias("name"), how.alias("how"))
