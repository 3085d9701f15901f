"""Exported result lines: JSON lines in, normalised medals table out.

The exporter wrote every field as text and a tie in several spellings, so the
reader declares an all-text schema (no inference pass, no silently nulled
years) and normalises in one projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medalgrid.functions.text import normalise_slot, parse_year, slot_names
from medalgrid.schema import MEDAL_COLUMNS, MEDALIST_COLUMNS, NATION_COLUMNS, RESULT_LINES, TEXT_COLUMNS


def normalise_results(lines: DataFrame) -> DataFrame:
    """Result lines (all text) to the medals table, one row per line.

    Year becomes an int when its trimmed text is digits, else null; the other
    columns turn ``''`` into null and JSON string arrays into ``'A; B'``.
    """
    return lines.select(
        parse_year(F.col("Year")).alias("Year"),
        *[normalise_slot(F.col(c)).alias(c) for c in TEXT_COLUMNS],
    )


def awards_from_lines(lines: DataFrame) -> DataFrame:
    """One row per winner of the distinct result lines.

    ``tie_pos`` numbers the winners of a slot; where its lists of medalists and
    nations differ in length, the missing side is null.
    """
    slots = F.array(
        *[
            F.struct(F.lit(place).alias("place"), F.arrays_zip(slot_names(F.col(m)).alias("medalist"), slot_names(F.col(n)).alias("nation")).alias("winners"))
            for place, (m, n) in enumerate(zip(MEDALIST_COLUMNS, NATION_COLUMNS), 1)
        ]
    )
    event = [parse_year(F.col("Year")).alias("Year"), *[normalise_slot(F.col(c)).alias(c) for c in ("Sport", "Discipline")]]
    per_slot = lines.select(*MEDAL_COLUMNS).distinct().select(*event, F.explode(slots).alias("slot"))
    winners = per_slot.select("Year", "Sport", "Discipline", "slot.place", F.posexplode("slot.winners").alias("at", "winner"))
    return winners.select(
        "Year", "Sport", "Discipline", "place", (F.col("at") + 1).cast("int").alias("tie_pos"),
        F.col("winner")["medalist"].alias("medalist"), F.col("winner")["nation"].alias("nation"),
    )


def read_results_json(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """Read JSON lines and normalise them into the medals table.

    By default the all-text schema is declared, so no inference pass runs
    and a quoted year is never silently nulled.  ``infer=True`` lets Spark
    infer the types first (one extra pass over the input); list-valued
    fields are then turned back into JSON text and everything else into
    text, so the same normalisation applies.
    """
    if not infer:
        return normalise_results(spark.read.schema(RESULT_LINES).json(path))
    raw = spark.read.json(path)
    types = dict(raw.dtypes)

    def as_text(c: str) -> F.Column:
        if c not in types:
            return F.lit(None).cast("string").alias(c)
        if types[c].startswith(("array", "struct", "map")):
            return F.to_json(F.col(c)).alias(c)
        return F.col(c).cast("string").alias(c)

    return normalise_results(raw.select(*[as_text(c) for c in MEDAL_COLUMNS]))


def write_medals(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Write the nine medal columns as Parquet or JSON lines.

    ``partition_by=["Year"]`` lays a large table out by year, so searches
    with a year filter read only the matching folders.
    """
    writer = df.select(*MEDAL_COLUMNS).write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def register_results(df: DataFrame, name: str = "Medals") -> DataFrame:
    """Expose the medals table to SQL under ``name``."""
    df.createOrReplaceTempView(name)
    return df
