"""Drop boilerplate lines: those whose log template recurs across documents.

A fixed-depth tree sorts lines by their number of words and then by their first
words. Words with digits count as variable fields from the start. In a leaf, a word
that few documents have at its place becomes a variable field too, and lines
that then read alike share a template, if most of their words are fixed. A
template found in 10 documents or more is boilerplate: the document with the smallest
``doc_id`` keeps its line, the others lose it.

Lines of fewer than 5 words recur by chance too, so they have no variable fields:
they are boilerplate if all their words are equal in a share of all documents, 1 % for
one word and a fifth of that for each further word, and in 10 documents at least. Most of
their words have to be free of digits, and one needs a letter, since numbers are data and
lone marks such as brackets are structure.

Defined results for odd input: a null text stays null; a document without ``doc_id``
is kept whole and takes no part in the comparison; rows that share a ``doc_id``
have to be copies of each other. All columns pass through; existing columns
named ``n_lines``, ``n_dropped`` or ``spans`` are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medalgrid.llm import exchange, textarrays

MIN_DOCUMENTS = 10
MIN_WORDS = 5
#: First words that choose a leaf, after the number of words.
DEPTH = 3
#: Share of a template's words that have to be fixed.
FIXED_SHARE = 0.7
#: Share of all documents that makes a line of one word boilerplate, and what each further word leaves of it.
SHORT_SHARE = 0.01
SHARE_PER_WORD = 0.2
BLOCK_BYTES = 6 << 20
VARIABLE = np.uint32(1)

_BLANK = r" \t\x0B\f\r"
_SHORT_LINE = rf"(?md)^[{_BLANK}]*+(?:[^\n{_BLANK}]++[{_BLANK}]*+){{1,{MIN_WORDS - 1}}}$"

_DIGIT = np.zeros(256, dtype=np.int64)
_DIGIT[ord("0") : ord("9") + 1] = 1


def _lines(piece: textarrays.Texts) -> tuple[np.ndarray, ...]:
    """Lines of a slice with enough words: text, line number, number of words; and all their words."""
    words = textarrays.words_of(piece)
    breaks = np.flatnonzero(piece.data == ord("\n"))
    digits = np.r_[0, np.cumsum(_DIGIT[piece.data])]
    tokens = np.maximum((words.hashes >> np.uint64(32)).astype(np.uint32), VARIABLE + np.uint32(1))
    tokens[digits[words.ends] > digits[words.starts]] = VARIABLE
    owner = textarrays.owners(words.bounds, np.arange(len(tokens)))
    line = np.searchsorted(breaks, words.starts) - np.searchsorted(breaks, piece.bounds[owner])
    opens = np.flatnonzero(np.r_[True, (line[1:] != line[:-1]) | (owner[1:] != owner[:-1])]) if len(tokens) else np.zeros(0, dtype=np.int64)
    sizes = np.diff(np.r_[opens, len(tokens)])
    long = sizes >= MIN_WORDS
    return piece.first + owner[opens[long]], line[opens[long]], sizes[long], tokens[np.repeat(long, sizes)]


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


def _mostly_fixed(sizes: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Whether enough words of each line are fixed for a template."""
    return np.add.reduceat(tokens != VARIABLE, _starts(sizes), dtype=np.int64) >= FIXED_SHARE * sizes


def _leaves(sizes: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """The tree's leaf for each line: number of words, then the first words."""
    leaf = textarrays.mix(sizes.astype(np.uint64))
    for depth in range(DEPTH):
        leaf = textarrays.mix(leaf ^ tokens[_starts(sizes) + depth])
    return leaf


_BLOCK = pa.schema([("shard", pa.int32()), *((n, pa.binary()) for n in ("docs", "lines", "sizes", "tokens", "decided"))])
_BLOCK_DDL = "shard int, docs binary, lines binary, sizes binary, tokens binary, decided binary"


def _rank_in_line(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """How many smaller documents of the block have an equal line."""
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    new_key = np.r_[True, keys[1:] != keys[:-1]]
    document = np.cumsum(new_key | np.r_[True, docs[1:] != docs[:-1]])
    rank = np.empty(len(keys), dtype=np.int64)
    rank[order] = document - np.maximum.accumulate(np.where(new_key, document, 0))
    return rank


def _send(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """Send lines to their leaf's shard; of equal lines in a block, as many as prove boilerplate."""
    for ids, texts in exchange.text_blocks(batches, BLOCK_BYTES):
        owner, lines, sizes, tokens = (np.concatenate(x) for x in zip(*map(_lines, textarrays.text_slices(texts))))
        docs = ids[owner]
        if len(docs):
            starts = _starts(sizes)
            rank = _rank_in_line(textarrays.span_hashes(tokens.astype(np.uint64), starts, starts + sizes), docs)
            fixed = _mostly_fixed(sizes, tokens)
        else:
            rank, fixed = docs, docs > 0
        # Lines beyond the first ones that are mostly variable stay: they need no answer, and those sent count for them.
        beyond = rank >= MIN_DOCUMENTS
        gone = beyond & fixed
        decided = exchange.merged_spans(docs[gone], lines[gone], lines[gone] + 1)
        tokens = tokens[np.repeat(~beyond, sizes)]
        docs, lines, sizes = docs[~beyond], lines[~beyond], sizes[~beyond]
        shard_of = (_leaves(sizes, tokens) % np.uint64(shards)).astype(np.int64) if len(docs) else docs
        rows = zip(
            exchange.by_shard(shards, shard_of),
            exchange.by_shard(shards, np.repeat(shard_of, sizes)),
            exchange.by_shard(shards, decided[0] % shards),
        )
        columns = [
            {
                "shard": k,
                "docs": exchange.pack(docs[r]),
                "lines": exchange.pack(lines[r]),
                "sizes": exchange.pack(sizes[r]),
                "tokens": tokens[t].tobytes(),
                "decided": exchange.pack_all(*(x[d] for x in decided)),
            }
            for k, (r, t, d) in enumerate(rows)
            if len(r) or len(d)
        ]
        yield pa.RecordBatch.from_pylist(columns, schema=_BLOCK)


def _documents_of(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For every item, the number of documents that have its key."""
    order = np.lexsort((docs, keys))
    ranked, owner = keys[order], docs[order]
    new_key = np.r_[True, ranked[1:] != ranked[:-1]]
    new_pair = new_key | np.r_[True, owner[1:] != owner[:-1]]
    group = np.cumsum(new_key) - 1
    counts = np.empty(len(keys), dtype=np.int64)
    counts[order] = np.bincount(group, weights=new_pair)[group]
    return counts


def _recurring(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Lines of a shard's leaves that belong to boilerplate templates, but for each template's first document."""
    joined = {name: [v.as_py() for v in table.column(name)] for name in table.column_names[1:]}
    docs, lines, sizes = (np.concatenate([exchange.unpack(v) for v in joined[n]]) for n in ("docs", "lines", "sizes"))
    tokens = np.frombuffer(b"".join(joined["tokens"]), dtype=np.uint32).copy()
    found = [exchange.unpack_all(v, 3) for v in joined["decided"]]
    if len(docs):
        leaf = _leaves(sizes, tokens)
        # Only leaves that enough documents reach can hold boilerplate.
        busy = _documents_of(leaf, docs) >= MIN_DOCUMENTS
        tokens = tokens[np.repeat(busy, sizes)]
        docs, lines, sizes, leaf = docs[busy], lines[busy], sizes[busy], leaf[busy]
    if len(docs):
        starts = _starts(sizes)
        place = np.arange(len(tokens)) - np.repeat(starts, sizes)
        at = textarrays.mix(np.repeat(leaf, sizes) + place.astype(np.uint64)) ^ tokens
        tokens[_documents_of(at, np.repeat(docs, sizes)) < MIN_DOCUMENTS] = VARIABLE
        template = textarrays.mix(leaf ^ textarrays.span_hashes(tokens.astype(np.uint64), starts, starts + sizes))
        first, _ = exchange.smallest_owner(template, docs)
        gone = _mostly_fixed(sizes, tokens) & (_documents_of(template, docs) >= MIN_DOCUMENTS) & (docs > first)
        found.append((docs[gone], lines[gone], lines[gone] + 1))
    found.append((np.zeros(0, dtype=np.int64),) * 3)
    return tuple(np.concatenate(column) for column in zip(*found))


def _common_short_lines(docs: DataFrame) -> dict[bytes, int]:
    """Short boilerplate lines, one space between words, and the first document of each.

    A line needs a share of all documents, so their number doesn't grow with the corpus.
    """
    docs = docs.where("doc_id IS NOT NULL")
    lines = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(_SHORT_LINE), F.lit(0))).alias("line"))
    lines = lines.select("doc_id", F.trim(F.regexp_replace("line", f"[{_BLANK}]+", " ")).alias("line")).distinct()
    words = F.split("line", " ")
    fixed = F.size(F.filter(words, lambda word: ~word.rlike("[0-9]")))
    share = SHORT_SHARE * F.pow(F.lit(SHARE_PER_WORD), F.size(words) - 1)
    common = (
        lines.groupBy("line")
        .agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
        .where((F.col("n") >= MIN_DOCUMENTS) & F.col("line").rlike(r"\p{L}") & (fixed >= FIXED_SHARE * F.size(words)))
        .crossJoin(F.broadcast(docs.agg(F.count_distinct("doc_id").alias("total"))))
        .where(F.col("n") >= share * F.col("total"))
    )
    return {row.line.encode(): row["first"] for row in common.select("line", "first").collect()}


def _finish(batches: Iterator[pa.RecordBatch], names: list[str], short: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    def stays(line: str, doc: int) -> bool:
        words = line.encode().split(None, MIN_WORDS - 1)
        return len(words) >= MIN_WORDS or doc <= short.get(b" ".join(words), doc)

    for batch in batches:
        texts, totals, dropped = [], [], []
        for doc, text, spans in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("spans")):
            text = text.as_py()
            lines = text.split("\n") if text else []
            totals.append(len(lines))
            starts, ends = exchange.flat_spans(spans)
            for start, end in zip(reversed(starts), reversed(ends)):
                del lines[start:end]
            if short and doc is not None:
                lines = [line for line in lines if stays(line, doc)]
            dropped.append(totals[-1] - len(lines))
            texts.append("\n".join(lines) if text else text)
        new = {"text": pa.array(texts, pa.string()), "n_lines": pa.array(totals, pa.int64()), "n_dropped": pa.array(dropped, pa.int64())}
        yield pa.RecordBatch.from_pydict({name: new.get(name, batch.column(name) if name in batch.schema.names else None) for name in names})


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text``, and the counts ``n_lines`` and ``n_dropped``."""
    docs = docs.drop("n_lines", "n_dropped", "spans")
    shards = exchange.shard_count(docs.sparkSession)
    blocks = docs.select("doc_id", "text").mapInArrow(lambda batches: _send(batches, shards), _BLOCK_DDL)
    answers = exchange.ask_shards(blocks, _recurring)
    schema = T.StructType([*docs.schema, T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])
    names, short = schema.names, _common_short_lines(docs)
    return exchange.with_spans(docs, answers).mapInArrow(lambda batches: _finish(batches, names, short), schema)
