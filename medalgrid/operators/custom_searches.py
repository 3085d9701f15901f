"""Run many stored searches, each a Boolean formula over its own criteria, against the medals table.

A search has ``criteria`` (column ``field`` contains ``term``), a ``formula`` that
joins their numbers by ``a`` (and), ``o`` (or), ``n`` (not) and parentheses,
the ``fields`` to show and a ``sort_field``. Formulas are data: they become short
programs that run on whole columns of a batch at a time, in three-valued logic. A term
is looked up once among a column's distinct values in a batch, however many
searches use it and however often a value recurs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medalgrid.schema import MEDAL_COLUMNS
from medalgrid.session import broadcast_if_small, cut_lineage

#: Searches that are sent to all tasks at a time; more take further passes over the medals.
SEARCHES_PER_PASS = 5_000
#: Found rows that a task puts together at a time.
ROWS_PER_BATCH = 50_000

_BINDING = {"(": 0, "o": 1, "a": 2, "n": 3}


def formula_program(formula: str | None, criteria: int) -> list[str] | None:
    """A formula in postfix order, or None if it is malformed or names a missing criterion.

    ``x n y`` means x and not y. ``n`` binds tightest, then ``a``, then ``o``. Without a
    formula, a lone criterion stands for itself.
    """
    text = (formula or "").replace(" ", "") or ("1" if criteria == 1 else "")
    words = re.findall("[0-9]+|[aon()]", text)
    if "".join(words) != text:
        return None
    program: list[str] = []
    waiting: list[str] = []
    after_value = False
    for word in words:
        if word.isdigit():
            if after_value or not 1 <= int(word) <= criteria:
                return None
            program.append(word)
            after_value = True
        elif word == "(" or (word == "n" and not after_value):
            if after_value:
                return None
            waiting.append(word)
        elif not after_value:
            return None
        elif word == ")":
            while waiting and waiting[-1] != "(":
                program.append(waiting.pop())
            if not waiting:
                return None
            waiting.pop()
        else:
            joint = "a" if word == "n" else word
            while waiting and _BINDING[waiting[-1]] >= _BINDING[joint]:
                program.append(waiting.pop())
            waiting += [joint, "n"] if word == "n" else [joint]
            after_value = False
    return program + waiting[::-1] if after_value and "(" not in waiting else None


def check_searches(searches: DataFrame) -> DataFrame:
    """Add each search's ``program`` and, for one that can't run, the ``reason``."""
    known = lambda name: F.coalesce(name.isin(MEDAL_COLUMNS), F.lit(False))
    names = F.forall("criteria", lambda c: known(c["field"])) & F.forall("fields", known) & known(F.col("sort_field"))
    program = F.udf(lambda formula, criteria: formula_program(formula, criteria), "array<string>")("formula", F.coalesce(F.size("criteria"), F.lit(0)))
    checked = searches.withColumn("program", program)
    reason = F.when(~F.coalesce(names, F.lit(False)), "unknown column").when(F.col("program").isNull(), "invalid formula")
    return checked.withColumn("reason", reason)


def _term_test(values: pa.Array, term: str | None) -> pa.Array:
    """Whether each value contains the term; ``%`` is any run of characters and ``_`` any one."""
    parts = re.split("([%_])", term or "")
    if len(parts) == 1:
        return pc.match_substring(values, parts[0])
    pattern = "".join({"%": ".*", "_": "."}.get(part) or re.escape(part) for part in parts)
    return pc.match_substring_regex(values, f"(?s){pattern}")


class _Tests:
    """Outcomes of all term tests on one batch of medals."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        self.columns = {name: batch.column(name).dictionary_encode() for name in MEDAL_COLUMNS}
        self.known: dict[tuple[str, str | None], pa.Array] = {}

    def __call__(self, field: str, term: str | None) -> pa.Array:
        if (field, term) not in self.known:
            column = self.columns[field]
            self.known[field, term] = _term_test(column.dictionary, term).take(column.indices)
        return self.known[field, term]

    def matches(self, program: list[str], criteria: list[dict]) -> np.ndarray:
        """Rows for which the formula is true; it may also be false or unknown."""
        values: list[pa.Array] = []
        for word in program:
            if word == "n":
                values.append(pc.invert(values.pop()))
            elif word in "ao":
                right, left = values.pop(), values.pop()
                values.append((pc.and_kleene if word == "a" else pc.or_kleene)(left, right))
            else:
                criterion = criteria[int(word) - 1]
                values.append(self(criterion["field"], criterion["term"]))
        return np.flatnonzero(pc.fill_null(values.pop(), False).to_numpy(zero_copy_only=False))


def _found_rows(batch: pa.RecordBatch, found: list[tuple[dict, np.ndarray]]) -> pa.RecordBatch:
    """The found rows of several searches: chosen columns, null in the others, and the value to sort by."""
    sizes = [len(rows) for _, rows in found]
    taken = batch.select(MEDAL_COLUMNS).take(pa.array(np.concatenate([rows for _, rows in found])))
    spread = lambda flags: pa.array(np.repeat(np.array(flags, dtype=bool), sizes))
    columns = {"search_id": pa.array(np.repeat([search["search_id"] for search, _ in found], sizes), pa.int64())}
    sort_value = pa.nulls(len(taken), pa.string())
    for name in MEDAL_COLUMNS:
        sort_value = pc.if_else(spread([search["sort_field"] == name for search, _ in found]), taken.column(name), sort_value)
        shown = spread([not search["fields"] or name in search["fields"] for search, _ in found])
        columns[name] = pc.if_else(shown, taken.column(name), pa.scalar(None, pa.string()))
    return pa.RecordBatch.from_pydict({**columns, "sort_value": sort_value})


def _pages(valid: DataFrame) -> Iterator[list[dict]]:
    page: list[dict] = []
    for row in valid.select("search_id", "criteria", "program", "fields", "sort_field").toLocalIterator():
        page.append(row.asDict(recursive=True))
        if len(page) == SEARCHES_PER_PASS:
            yield page
            page = []
    if page:
        yield page


def _value_counts(medals: DataFrame, shared: Broadcast) -> DataFrame:
    """How many rows of each batch a search finds, per value of its sort column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tests, ids, values, counts = _Tests(batch), [], [pa.array([], pa.string())], [pa.array([], pa.int64())]
            for search in shared.value:
                rows = tests.matches(search["program"], search["criteria"])
                column = tests.columns[search["sort_field"]]
                found = pc.value_counts(column.indices.take(pa.array(rows)))
                ids += [search["search_id"]] * len(found)
                values.append(column.dictionary.take(found.field("values")))
                counts.append(found.field("counts"))
            columns = [pa.array(ids, pa.int64()), pa.concat_arrays(values), pa.concat_arrays(counts)]
            yield pa.RecordBatch.from_arrays(columns, names=["search_id", "sort_value", "n"])

    return medals.select(MEDAL_COLUMNS).mapInArrow(run, "search_id long, sort_value string, n long")


def _matched(medals: DataFrame, shared: Broadcast) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tests, found, held = _Tests(batch), [], 0
            for search in shared.value:
                rows = tests.matches(search["program"], search["criteria"])
                if len(rows):
                    found.append((search, rows))
                    held += len(rows)
                if held >= ROWS_PER_BATCH:
                    yield _found_rows(batch, found)
                    found, held = [], 0
            if found:
                yield _found_rows(batch, found)

    columns = ", ".join(f"{name} string" for name in [*MEDAL_COLUMNS, "sort_value"])
    return medals.select(MEDAL_COLUMNS).mapInArrow(run, f"search_id long, {columns}")


def _ranks(counts: DataFrame) -> DataFrame:
    """The ``rank`` of each search's values: 1 plus the found rows with a smaller value, null being the smallest."""
    counts = counts.groupBy(F.col("search_id").alias("_search"), F.col("sort_value").alias("_value")).agg(F.sum("n").alias("n"))
    before = Window.partitionBy("_search").orderBy(F.asc_nulls_first("_value")).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select("_search", "_value", (F.coalesce(F.sum("n").over(before), F.lit(0)) + 1).alias("rank"))


def run_custom_searches(medals: DataFrame, checked: DataFrame) -> DataFrame:
    """Every pair of a valid search and a medal row that it finds, ranked by the search's sort column.

    ``checked`` comes from :func:`check_searches`. Searches are read in pages of bounded size.
    They run twice: first only to count the rows per sort value, which gives the ranks. Found rows can be
    many times the medals, so they are never stored on the way.
    """
    context = medals.sparkSession.sparkContext
    pages = [context.broadcast(page) for page in _pages(checked.where("reason IS NULL"))] or [context.broadcast([])]
    ranks = cut_lineage(_ranks(reduce(DataFrame.unionByName, [_value_counts(medals, page) for page in pages])))
    found = reduce(DataFrame.unionByName, [_matched(medals, page) for page in pages])
    same: Column = (F.col("search_id") == F.col("_search")) & F.col("sort_value").eqNullSafe(F.col("_value"))
    return found.join(broadcast_if_small(ranks), same).select("search_id", "rank", *MEDAL_COLUMNS)
