"""Name normalisation helpers that Spark has no built-in for (Unicode forms, entities).

They are vectorised pandas UDFs and are applied to distinct values only, after
Spark has reduced the data to one row per spelling.
"""

from __future__ import annotations

import html
import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPACE = re.compile(r"\s+")


def _without_accents(text: str) -> str:
    """``text`` without accents; marks that belong to a letter, as in Indic scripts, stay."""
    return "".join(ch for ch in unicodedata.normalize("NFKD", text) if unicodedata.combining(ch) < 200)


def canonical_nation_text(s: str | None) -> str | None:
    """White space trimmed, NFC form, lower case by Unicode rules."""
    if s is None:
        return None
    return unicodedata.normalize("NFC", s.strip()).lower()


def identity_key_text(s: str | None) -> str | None:
    """A spelling-insensitive key for a person or team name.

    HTML entities are decoded, accents removed, case folded, punctuation turned into spaces and the words sorted,
    so 'Müller, Cy', 'cy  MULLER' and 'Cy M&#252;ller' share one key.
    """
    if s is None:
        return None
    t = _without_accents(html.unescape(s))
    t = "".join(ch if ch.isalnum() or unicodedata.category(ch)[0] == "M" else " " for ch in t.casefold())
    words = sorted(w for w in _SPACE.split(t) if w)
    return " ".join(words)


def nation_key_text(s: str | None) -> str | None:
    """A spelling-insensitive key for a nation name, word order kept.

    HTML entities are decoded, accents removed, case folded and runs of
    white space collapsed, so 'C&ocirc;te  Nord', 'cote nord' and
    'CÔTE NORD ' share one key.
    """
    if s is None:
        return None
    t = _without_accents(html.unescape(s))
    return " ".join(_SPACE.split(t.casefold().strip()))


def _canonical_nation(s: pd.Series) -> pd.Series:
    return s.map(canonical_nation_text)


def _identity_key(s: pd.Series) -> pd.Series:
    return s.map(identity_key_text)


def _nation_key(s: pd.Series) -> pd.Series:
    return s.map(nation_key_text)


def _composed(s: pd.Series) -> pd.Series:
    return s.map(lambda text: None if text is None else unicodedata.normalize("NFC", text))


# Marked nondeterministic so the optimizer keeps them where they are written:
# after the aggregation to distinct spellings.  A deterministic UDF lets a
# filter on its result be pushed below that aggregation, running Python once
# per row instead of once per spelling.
canonical_nation = F.pandas_udf(_canonical_nation, T.StringType()).asNondeterministic()
identity_key = F.pandas_udf(_identity_key, T.StringType()).asNondeterministic()
nation_key = F.pandas_udf(_nation_key, T.StringType()).asNondeterministic()
composed = F.pandas_udf(_composed, T.StringType()).asNondeterministic()

#: Entities in exported names; the ampersand comes last, so that nothing is decoded twice.
ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&amp;": "&"}


def plain_name(name: Column) -> Column:
    """A name with entities decoded, accents composed and no spaces at its ends; case stays."""
    for entity, character in ENTITIES.items():
        name = F.replace(name, F.lit(entity), F.lit(character))
    return F.trim(composed(name))
