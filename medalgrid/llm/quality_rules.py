"""Heuristic quality rules for documents, evaluated inside one Spark projection.

A table of thresholds is compiled into Column expressions over text ratios
(length, symbols, stop words, lines), so a rule set is data: pass another
table to change it. Everything runs on Spark's own functions and needs no
shuffle. Words are runs of characters outside ASCII white space.

Defined results for odd input: a null text reads as an empty one; a text without
words has zero counts and is not kept; a null or unknown language uses the stop
words of all languages; further input columns pass through `apply_rules`, and one
that is named like a new column is replaced by it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Threshold(NamedTuple):
    """Bounds that a document's ratio has to keep, both included; None: open."""

    metric: str
    at_least: float | None
    at_most: float | None


#: Per word: mean length, symbols, exclamation marks, stop words. Per line with
#: words: repeated lines.
THRESHOLDS = (
    Threshold("mean_word_chars", 2.0, 14.0),
    Threshold("symbol_ratio", None, 0.2),
    Threshold("exclamation_ratio", None, 0.2),
    Threshold("stop_word_ratio", 0.02, None),
    Threshold("dup_line_ratio", None, 0.5),
)

#: Frequent function words, lower case, by language code.
STOP_WORDS = {
    "de": "der die das und in den von zu mit ist im für auf nicht ein eine sich des dem",
    "en": "the of and to in a is that for it as was with be by on not this are from at",
    "es": "de la que el en y a los se del las un por con una para su es lo como",
    "fr": "de la le et les des en un une du que est pour qui dans par sur au plus avec",
}

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


def _replaced(text: Column, characters: str, by: str) -> Column:
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(by))
    return text


def _ratio(part: Column, whole: Column) -> Column:
    return F.coalesce(F.try_divide(part.cast("double"), whole), F.lit(0.0))


def _stop_words(word: Column, lang: Column) -> Column:
    word = F.lower(word)
    every = sorted({w for words in STOP_WORDS.values() for w in words.split()})
    chosen = F.when(F.lit(False), False)
    for code, words in STOP_WORDS.items():
        chosen = chosen.when(lang == code, word.isin(words.split()))
    return chosen.otherwise(word.isin(every))


def _pairs(left: str, right: str, ahead: int) -> Column:
    """Hash of each item of ``left`` with the item of ``right`` that stands ``ahead`` places on."""
    later = F.slice(right, ahead + 1, F.greatest(F.size(right) - ahead, F.lit(0)))
    return F.zip_with(left, later, lambda a, b: F.xxhash64(a, b))


def _repeated_words(ordered: Column) -> Column:
    """Words inside windows that occur twice or more, from (hash, place) pairs ordered by hash.

    Equal windows are neighbours in this order. The places of the repeated
    ones, in text order, then give the words covered by their union.
    """
    twins = F.filter(
        ordered,
        lambda x, i: (x["hash"] == F.get(ordered, i - 1)["hash"]) | (x["hash"] == F.get(ordered, i + 1)["hash"]),
    )
    covered = F.aggregate(
        F.sort_array(F.transform(twins, lambda x: x["place"])),
        F.struct(F.lit(0).alias("n"), F.lit(-REPEAT_WINDOW).alias("last")),
        lambda done, at: F.struct(
            (done["n"] + F.least(F.lit(REPEAT_WINDOW), at - done["last"])).alias("n"), at.alias("last")
        ),
        lambda done: done["n"],
    )
    return F.coalesce(covered, F.lit(0)).cast("long")


def measure(docs: DataFrame) -> DataFrame:
    """Add the counts and ratios that rules refer to, all narrow work over ``text`` and ``lang``.

    ``stop_word_ratio`` counts one stop word more than there is, so short texts
    aren't judged by chance.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    words = F.array_remove(F.split(_replaced(text, WHITE_SPACE[1:], " "), " "), "")
    window = REPEAT_WINDOW
    hashed = (
        docs.withColumns({"_words": words, "_lines": lines})
        .withColumn("_hashes", F.transform("_words", lambda word: F.xxhash64(word)))
        .withColumn("_two", _pairs("_hashes", "_hashes", 1))
        .withColumn("_four", _pairs("_two", "_two", 2))
        .withColumn("_windows", F.slice(_pairs("_four", "_hashes", 4), 1, F.greatest(F.size("_hashes") - (window - 1), F.lit(0))))
        .withColumn(
            "_ordered",
            F.when(
                F.size(F.array_distinct("_windows")) < F.size("_windows"),
                F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("place")))),
            ),
        )
    )
    counted = hashed.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": _repeated_words(F.col("_ordered")),
            "_n_lines": F.size("_lines"),
            "_n_stop": F.size(F.filter("_words", lambda word: _stop_words(word, F.col("lang")))),
            "_n_exclaimed": F.length(text) - F.length(_replaced(text, "!", "")),
        }
    )
    return counted.withColumns(
        {
            "mean_word_chars": _ratio(F.col("word_chars"), F.col("n_words")),
            "symbol_ratio": _ratio(F.col("n_symbols"), F.col("n_words")),
            "exclamation_ratio": _ratio(F.col("_n_exclaimed"), F.col("n_words")),
            "stop_word_ratio": _ratio(F.col("_n_stop") + 1, F.col("n_words")),
            "dup_line_ratio": _ratio(F.col("n_dup_lines"), F.col("_n_lines")),
        }
    ).drop("_words", "_lines", "_hashes", "_two", "_four", "_windows", "_ordered", "_n_lines", "_n_stop", "_n_exclaimed")


def compile_rules(thresholds: tuple[Threshold, ...] = THRESHOLDS) -> Column:
    """One Boolean Column: true when every ratio lies within its bounds."""
    verdict = F.lit(True)
    for rule in thresholds:
        if rule.at_least is not None:
            verdict &= F.col(rule.metric) >= rule.at_least
        if rule.at_most is not None:
            verdict &= F.col(rule.metric) <= rule.at_most
    return verdict


def apply_rules(docs: DataFrame, thresholds: tuple[Threshold, ...] = THRESHOLDS) -> DataFrame:
    """Measure every document and add ``base_failed`` and ``kept``.

    ``base_failed`` marks texts with fewer than 10 words, or with over 20 % of
    their words inside 5-word windows that repeat; those are never kept.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    # The optimizer moves filters on plain expressions below the projections and then repeats
    # every count inside them; it leaves an expression that names its partition in place.
    here = F.spark_partition_id() >= 0
    return measure(docs).withColumn("base_failed", failed).withColumn("kept", here & ~F.col("base_failed") & compile_rules(thresholds))
