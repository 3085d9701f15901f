"""Find names that resemble a search term, spelling mistakes included.

A term of n letters may have one mistake per four letters, two at most. Cut into
one part more than mistakes, it keeps at least one part unharmed; so only names
that share the first letters of a part with a term are compared with it. The
comparison looks for the term in all runs of successive words of the name.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medalgrid.session import broadcast_if_small

MOST_EDITS = 2
LETTERS_PER_EDIT = 4
#: First letters of a part that a name has to share.
GRAM = 3


def plain_words_text(text: str | None) -> str | None:
    """NFC form, lower case, one space between words; null for a blank text."""
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFC", text).lower().split()) or None


def _plain_words(texts: pd.Series) -> pd.Series:
    return texts.map(plain_words_text)


# Nondeterministic, so that it runs once per distinct text, where it is written.
plain_words = F.pandas_udf(_plain_words, T.StringType()).asNondeterministic()


def _grams_of_parts(term: Column, edits: Column) -> Column:
    """The first letters of each part of a term."""
    start = lambda part: F.floor(part * F.length(term) / (edits + 1)).cast("int")
    gram = lambda part: F.substring(term, start(part) + 1, F.least(start(part + 1) - start(part), F.lit(GRAM)))
    return F.transform(F.sequence(F.lit(0), edits), gram)


def _grams(name: Column) -> Column:
    """All runs of one to three letters of a name."""
    of_size = lambda n: F.transform(F.sequence(F.lit(1), F.length(name)), lambda at: F.substring(name, at, F.lit(n)))
    return F.array_distinct(F.flatten(F.array(*map(of_size, range(1, GRAM + 1)))))


def _fewest_edits(name: Column, term: Column, edits: Column) -> Column:
    """Fewest edits between the term and successive words of the name; null if there are more than allowed."""
    words = F.split(name, " ")
    # Runs of words from each start; those of another length than the term allows are not compared.
    runs = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.size(words)),
            lambda first: F.transform(
                F.sequence(F.lit(1), F.size(words) - first + 1), lambda count: F.array_join(F.slice(words, first, count), " ")
            ),
        )
    )
    near = F.filter(runs, lambda run: F.abs(F.length(run) - F.length(term)) <= edits)
    distance = F.array_min(F.transform(near, lambda run: F.levenshtein(run, term)))
    return F.when(distance <= edits, distance)


def find_names(terms: DataFrame, names: DataFrame) -> DataFrame:
    """``term``, ``name`` and ``edits`` for each of the distinct ``names`` that resembles one of the distinct ``terms``."""
    plain_terms = terms.select("term", plain_words("term").alias("plain_term")).where("plain_term IS NOT NULL")
    allowed = F.least(F.floor(F.length("plain_term") / LETTERS_PER_EDIT), F.lit(MOST_EDITS)).cast("int")
    plain_terms = plain_terms.withColumn("allowed", allowed)
    parts = plain_terms.withColumn("gram", F.explode(F.array_distinct(_grams_of_parts(F.col("plain_term"), F.col("allowed")))))
    plain_names = names.select("name", plain_words("name").alias("plain_name")).where("plain_name IS NOT NULL")
    grams = plain_names.withColumn("gram", F.explode(_grams(F.col("plain_name"))))
    pairs = grams.join(broadcast_if_small(parts), "gram").drop("gram").distinct()
    found = pairs.withColumn("edits", _fewest_edits(F.col("plain_name"), F.col("plain_term"), F.col("allowed")))
    return found.where("edits IS NOT NULL").select("term", "name", "edits")
