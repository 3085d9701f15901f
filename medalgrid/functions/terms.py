"""Search-term matching as Spark column expressions.

A term matches a value when some substring of the value matches the term,
where ``%`` stands for any run of characters and ``_`` for any one character;
every other character, backslash included, stands for itself.  Matching is
case-sensitive and nothing is trimmed.  A null value never matches (the
result is SQL NULL, so ``NOT`` of it is NULL too), and a blank term matches
every non-null value.  Terms are passed as values, never spliced into SQL
text, so quotes in a term are harmless.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def escape_backslashes(term: str) -> str:
    """Make every backslash literal under LIKE's default escape character."""
    return term.replace("\\", "\\\\")


def escape_wildcards(term: str) -> str:
    """Make ``%``, ``_`` and backslash literal under LIKE."""
    return escape_backslashes(term).replace("%", "\\%").replace("_", "\\_")


def like_pattern(term: str, literal: bool = False) -> str:
    """The LIKE pattern that finds ``term`` anywhere in a value."""
    body = escape_wildcards(term) if literal else escape_backslashes(term)
    return f"%{body}%"


def like_pattern_col(term: Column) -> Column:
    """Column form of :func:`like_pattern`; a null term is treated as blank."""
    body = F.replace(F.coalesce(term, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.concat(F.lit("%"), body, F.lit("%"))


def term_matches(
    value: ColumnOrName,
    term: str | Column,
    literal: bool = False,
    missing_as_empty: bool = False,
) -> Column:
    """Boolean column: ``value`` contains ``term`` under the wildcard rules.

    ``literal=True`` turns wildcards off.  ``missing_as_empty=True`` reads a
    null value as ``''``.  With a string term and no wildcard Spark rewrites the
    LIKE into a plain substring test that Parquet scans can push down.
    """
    v = _col(value).cast("string")
    if missing_as_empty:
        v = F.coalesce(v, F.lit(""))
    if isinstance(term, Column):
        if literal:
            return F.instr(v, F.coalesce(term, F.lit(""))) > 0
        return F.like(v, like_pattern_col(term))
    if literal:
        return v.contains(term)
    return v.like(like_pattern(term))


def criterion(column: str, term: str, literal: bool = False, missing_as_empty: bool = False) -> Column:
    """One search criterion: ``column`` contains ``term``; combine with & | ~."""
    return term_matches(column, term, literal=literal, missing_as_empty=missing_as_empty)
