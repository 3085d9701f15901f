"""Judge documents by the perplexity of a Kneser-Ney model of trusted text.

The model is an interpolated modified Kneser-Ney model with three layers. The upper
one counts pairs of words, the middle one words, each once per document and different word
before it. Both hold all trusted texts and grow with the corpus, so their counts stay in
shards, chosen by hash: a frequent word spreads over all of them. The lowest layer spells
words, known or not, by 4-grams over 48 classes of bytes; it has 48^4 entries (21 MB)
however large the corpus is, so it goes to every task.

Documents are read in blocks. A block asks every shard once for the counts of its
different words and pairs; the answers meet the block's texts again and give each
document's perplexity. Questions and texts take up more than twice the room of the corpus, so
documents are judged in portions, and each portion's files go before the next one starts.

Trusted documents would look too good to a model that has read them. So there are
two sets of counts, each from one half of the trusted documents, and every
document is judged by the half it isn't in. A document is kept up to the perplexity
that 99.5 % of the trusted documents of its language stay under.

Defined results for odd input: a text without words has no perplexity and is not
kept; rows that share a ``doc_id`` are read as one document, those without one
are judged by spelling only; a null language is one of its own; a language without
trusted documents uses the threshold of all trusted documents; without any trusted
text every class is equally likely and every text with words is kept. Columns besides
``doc_id``, ``text`` and ``lang`` are left out. Documents are read twice and have to come
in the same order both times, as files do; otherwise the job stops with an error.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medalgrid.llm import exchange, textarrays
from medalgrid.session import cut_lineage, fits, stored

ORDER = 4
CLASSES = 48
KEPT_SHARE = 0.995

#: Bytes of text whose words a task folds into one block.
BLOCK_BYTES = 4 << 20
#: Bytes of text that are spelled out at a time; each takes about 80 bytes of memory.
SLICE_BYTES = 1 << 19
#: Bits kept of the hashes of words and of pairs.
WORD_BITS, PAIR_BITS = 40, 48
#: Size of the filter that keeps most other texts out of the join with trusted documents: 8 MB.
FILTER_BITS = 1 << 26
#: Up to so many trusted documents, their identifiers go to every task (8 MB) and no text is shuffled to find them.
SENT_IDS = 1_000_000
#: Documents are judged in so many portions, one after the other.
PORTIONS = 6

#: Classes: word start, word end, letters a to z, any capital, digit, 8 signs, and 10 for all other bytes.
_CLASS = 38 + np.arange(256) % 10
_CLASS[ord("a") : ord("z") + 1] = np.arange(2, 28)
_CLASS[ord("A") : ord("Z") + 1] = 28
_CLASS[ord("0") : ord("9") + 1] = 29
for _place, _sign in enumerate(".,;:!?'-"):
    _CLASS[ord(_sign)] = 30 + _place


def _spellings(piece: textarrays.Texts) -> tuple[textarrays.Words, np.ndarray, np.ndarray]:
    """Words of a slice, the 4-gram that ends at each of their bytes and after them, and each word's first one."""
    words = textarrays.words_of(piece)
    sizes = words.ends - words.starts + 1
    begins = np.cumsum(sizes) - sizes
    place = np.arange(int(sizes.sum())) - np.repeat(begins, sizes)
    classes = _CLASS[piece.data[np.minimum(np.repeat(words.starts, sizes) + place, len(piece.data) - 1)]]
    classes[begins + sizes - 1] = 1
    gram = classes.copy()
    for back in range(1, ORDER):
        earlier = np.r_[np.zeros(back, dtype=np.int64), classes[:-back]][: len(classes)]
        gram += np.where(place >= back, earlier, 0) * CLASSES**back
    return words, gram, begins


def _spelled(gram: np.ndarray, begins: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Log2 probability of each word's spelling."""
    return np.add.reduceat(letters[gram].astype(np.float64), begins) if len(begins) else np.zeros(0)


def half_of(ids: np.ndarray) -> np.ndarray:
    """The half of the trusted text, 0 or 1, whose counts judge a document; trusted ones belong to the other."""
    return (textarrays.mix(ids.astype(np.uint64)) & np.uint64(1)).astype(np.int64)


def _order(values: np.ndarray) -> np.ndarray:
    """Stable order of values from 0 up; sorting them together with their places is much faster than ``argsort``."""
    room = len(values).bit_length()
    if not len(values) or int(values.max()) >> (63 - room):
        return np.argsort(values, kind="stable")
    return np.sort(values << room | np.arange(len(values))) & ((1 << room) - 1)


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the keys, and where in it each different key begins."""
    order = _order(keys)
    return order, np.flatnonzero(np.r_[True, np.diff(keys[order]) != 0][: len(keys)])


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different keys in order, the position among them of every key, and how often each occurs."""
    order, first = _groups(keys)
    times = np.diff(np.r_[first, len(keys)])
    place = np.empty_like(order)
    place[order] = np.repeat(np.arange(len(first)), times)
    return keys[order[first]], place, times


class Block(NamedTuple):
    """The words of many texts, each with the word before it.

    ``names`` holds the different words, each under the half that judges it; ``before``
    and ``after`` are positions in it, one for each different pair, in about the order of ``prints``.
    ``pair_of`` leads from each word of the texts to its pair.
    """

    names: np.ndarray
    before: np.ndarray
    after: np.ndarray
    prints: np.ndarray
    times: np.ndarray
    pair_of: np.ndarray


def _pair_prints(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    mixed = textarrays.mix(textarrays.mix(before.astype(np.uint64)) + after.astype(np.uint64))
    return (mixed >> np.uint64(64 - PAIR_BITS)).astype(np.int64)


def _chain(words: textarrays.Words, half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every word of a slice and the one before it; 0 and the half stand for the start of a text."""
    sizes = np.diff(words.bounds)
    half = np.repeat(half, sizes)
    names = (words.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64) << 1 | half
    before = np.roll(names, 1)
    opens = words.bounds[:-1][sizes > 0]
    before[opens] = half[opens]
    return before, names


def _block(chains: list[tuple[np.ndarray, np.ndarray]]) -> Block:
    before, after = (np.concatenate(column) for column in zip(*chains))
    names, at, _ = _distinct(np.r_[before, after])
    pairs, pair_of, times = _distinct(at[: len(before)] * len(names) + at[len(before) :])
    before, after = np.divmod(pairs, max(len(names), 1))
    prints = _pair_prints(names[before], names[after])
    order = _order(prints >> 5)  # leaves room for places; the order only helps compression
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    return Block(names, before[order], after[order], prints[order], times[order], place[pair_of])


def _pack(*columns: np.ndarray) -> bytes:
    return zstandard.compress(exchange.pack_all(*columns), 1)


def _unpack(data: bytes, n: int) -> tuple[np.ndarray, ...]:
    return exchange.unpack_all(zstandard.decompress(data), n)


def _name_shards(names: np.ndarray, shards: int) -> list[np.ndarray]:
    return exchange.by_shard(shards, (names >> 1) % shards)


#: Kinds of packed counts: 4-grams; pairs; words with their counts as context and the number of their own contexts.
LETTERS, PAIRS, WORDS = range(3)
_COUNTS = pa.schema([("kind", pa.int32()), ("shard", pa.int32()), ("data", pa.binary())])
_COUNTS_DDL = "kind int, shard int, data binary"


def _count(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """Pairs and words of trusted texts, under the half that they help to judge, and their 4-grams."""
    letters = np.zeros(CLASSES**ORDER, dtype=np.int64)
    for ids, texts in exchange.text_blocks(batches, BLOCK_BYTES):
        chains, sizes, half = [], [], 1 - half_of(ids)
        for piece in textarrays.text_slices(texts, SLICE_BYTES):
            words, gram, _ = _spellings(piece)
            grams, times = np.unique(gram, return_counts=True)
            letters[grams] += times
            chains.append(_chain(words, half[piece.first : piece.first + len(piece.bounds) - 1]))
            sizes.append(np.diff(words.bounds))
        block = _block(chains)
        places = np.sort(block.pair_of * len(ids) + np.repeat(np.arange(len(ids)), np.concatenate(sizes)))
        pairs = places[np.r_[True, np.diff(places) != 0][: len(places)]] // len(ids)
        times = np.bincount(block.after[pairs], minlength=len(block.names))
        rows = []
        for shard, r in enumerate(_name_shards(block.names, shards)):
            r = r[times[r] > 0]
            if len(r):
                rows.append({"kind": WORDS, "shard": shard, "data": _pack(block.names[r], *np.zeros((4, len(r)), dtype=np.int64), times[r])})
        for shard, r in enumerate(exchange.by_shard(shards, block.prints % shards)):
            if len(r):
                r = r[_order(block.before[r])]
                rows.append({"kind": PAIRS, "shard": shard, "data": _pack(block.names[block.before[r]], block.names[block.after[r]], block.times[r])})
        yield pa.RecordBatch.from_pylist(rows, schema=_COUNTS)
    seen = np.flatnonzero(letters)
    yield pa.RecordBatch.from_pylist([{"kind": LETTERS, "shard": 0, "data": _pack(seen, letters[seen])}], schema=_COUNTS)


def _sum_by(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    order, first = _groups(keys)
    return keys[order][first], *(np.add.reduceat(column[order], first) if len(first) else column for column in columns)


def _merge(table: pa.Table, shards: int) -> pa.Table:
    """Add up one shard's counts; from pairs, also what they say about the words that others follow."""
    kind, shard = table["kind"][0].as_py(), table["shard"][0].as_py()
    columns = [np.concatenate(c) for c in zip(*(_unpack(data.as_py(), {LETTERS: 2, PAIRS: 3, WORDS: 6}[kind]) for data in table["data"]))]
    if kind != PAIRS:
        rows = [{"kind": kind, "shard": shard, "data": _pack(*_sum_by(*columns))}]
    else:
        before, after, times = columns
        prints = _pair_prints(before, after)
        order, first = _groups(prints)
        prints, context, times = prints[order[first]], before[order[first]], np.add.reduceat(times[order], first)
        rows = [{"kind": PAIRS, "shard": shard, "data": _pack(prints, times)}]
        facts = times, times == 1, times == 2, times > 2, np.zeros_like(times)
        names, *facts = _sum_by(context, *(fact.astype(np.int64) for fact in facts))
        for at, r in enumerate(_name_shards(names, shards)):
            if len(r):
                rows.append({"kind": WORDS, "shard": at, "data": _pack(names[r], *(fact[r] for fact in facts))})
    textarrays.give_back_memory()
    return pa.Table.from_pylist(rows, schema=_COUNTS)


def _letter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for data in batch.column("data"):
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in _unpack(data.as_py(), 2)], names=["gram", "n"])


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many pairs, and words of each half, have a count of 1, 2, 3, 4 or more."""
    for batch in batches:
        for kind, data in zip(batch.column("kind").to_pylist(), batch.column("data")):
            columns = _unpack(data.as_py(), 2 if kind == PAIRS else 6)
            half = columns[0] & 1 if kind == WORDS else np.zeros_like(columns[0])
            for h in range(2):
                counts = columns[-1][(half == h) & (columns[-1] > 0)]
                times = np.bincount(np.minimum(counts, 5), minlength=6)[1:]
                rows = [{"kind": kind, "half": h, "n": n, "times": int(t), "total": int(counts.sum()) if n == 1 else 0} for n, t in enumerate(times, 1)]
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("kind", pa.int32()), ("half", pa.int32()), *((c, pa.int64()) for c in ("n", "times", "total"))]))


def _texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Texts of the documents in ``ids``; if those are many, most others are left out before the shuffle."""
    if fits(ids, SENT_IDS):
        return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    parts = ids.groupBy(F.bitmap_bucket_number(bit + 1).alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit + 1)).alias("bits"))
    table = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for row in parts.collect():
        table[(row["at"] - 1) * len(row["bits"]) : row["at"] * len(row["bits"])] = np.frombuffer(row["bits"], dtype=np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(zstandard.compress(table, 1))

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(zstandard.decompress(shared.value), dtype=np.uint8)
        for batch in batches:
            at = batch.column("bit").to_numpy()
            yield batch.select(["doc_id", "text"]).filter(pa.array(table[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1))

    return docs.select("doc_id", "text", bit.alias("bit")).mapInArrow(screen, "doc_id long, text string").join(ids, "doc_id")


def _discounts(times: dict[int, int]) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts for counts of 1, 2 and 3 or more, from how many items have each count."""
    one, two, three, four = (times.get(n, 0) for n in range(1, 5))
    if not (one and two and three):
        return 0.5, 0.75, 0.9  # too few kinds of counts to estimate from
    share = one / (one + 2 * two)
    return tuple(min(max(x, 0.05), n) for n, x in ((1, 1 - 2 * share * two / one), (2, 2 - 3 * share * three / two), (3, 3 - 4 * share * four / three)))


def _fit_letters(counts: DataFrame) -> np.ndarray:
    """Log2 probability of the last class of each 4-gram, given the first three, from ``gram`` and ``n``."""
    orders = [counts]
    for order in range(ORDER - 1, 0, -1):
        # Lower orders count in how many contexts a gram occurs, not how often.
        orders.append(orders[-1].groupBy(F.pmod("gram", F.lit(CLASSES**order)).alias("gram")).agg(F.count("*").alias("n")))
    table = np.full(1, 1 / CLASSES)
    for order, grams in enumerate(reversed(orders), 1):
        kinds = grams.where("n <= 4").groupBy("n").agg(F.count("*").alias("times")).collect()
        first, second, more = _discounts({row.n: row.times for row in kinds})
        discount = F.when(F.col("n") == 1, first).when(F.col("n") == 2, second).otherwise(more)
        grams = grams.withColumns({"context": F.floor(F.col("gram") / CLASSES), "discount": discount})
        contexts = grams.groupBy("context").agg(F.sum("n").alias("total"), F.sum("discount").alias("held"))
        joined = grams.join(contexts, "context").select(
            "gram", "context", ((F.col("n") - F.col("discount")) / F.col("total")).alias("share"), (F.col("held") / F.col("total")).alias("rest")
        )
        rows = joined.toArrow()
        share, rest = np.zeros(CLASSES**order), np.ones(CLASSES ** (order - 1))
        share[rows["gram"].to_numpy()] = rows["share"].to_numpy()
        rest[rows["context"].to_numpy()] = rows["rest"].to_numpy()
        lower = np.tile(table, CLASSES) if order > 1 else np.repeat(table, CLASSES)
        table = share + np.repeat(rest, CLASSES) * lower
    return np.log2(table).astype(np.float32)


class Weights(NamedTuple):
    """Discounts of pairs and of words, and for each half the number of contexts and the log2 weight of spelling."""

    pairs: np.ndarray
    words: np.ndarray
    total: np.ndarray
    rest: np.ndarray


def _weigh(known: DataFrame) -> Weights:
    tally = known.mapInArrow(_tally, "kind int, half int, n long, times long, total long")
    rows = tally.groupBy("kind", "half", "n").agg(F.sum("times").alias("times"), F.sum("total").alias("total")).collect()
    discounts = []
    for kind in (PAIRS, WORDS):
        discounts.append(np.r_[0, _discounts({n: sum(r.times for r in rows if (r.kind, r.n) == (kind, n)) for n in range(1, 5)})])
    total, held = np.zeros(2), np.zeros(2)
    for row in rows:
        if row.kind == WORDS:
            total[row.half] += row.total
            held[row.half] += row.times * discounts[1][min(row.n, 3)]
    return Weights(*discounts, np.maximum(total, 1), np.log2(np.where(total > 0, held, 1) / np.maximum(total, 1)))


def fit(docs: DataFrame, trusted_ids: DataFrame) -> tuple[np.ndarray, DataFrame, Weights]:
    """The layer of letters, the packed counts of pairs and words, and the weights that join the layers."""
    shards = exchange.shard_count(docs.sparkSession)
    texts = _texts_of(docs, trusted_ids).select("doc_id", "text")
    merge = lambda table: _merge(table, shards)
    counts = texts.mapInArrow(lambda batches: _count(batches, shards), _COUNTS_DDL).groupBy("kind", "shard").applyInArrow(merge, _COUNTS_DDL)
    counts = stored(counts, "word-pairs")
    letters = _fit_letters(counts.where(F.col("kind") == LETTERS).mapInArrow(_letter_rows, "gram long, n long"))
    words = counts.where(F.col("kind") == WORDS).groupBy("kind", "shard").applyInArrow(merge, _COUNTS_DDL)
    known = counts.where(F.col("kind") == PAIRS).union(stored(words, "words"))
    return letters, known, _weigh(known)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """Blocks of documents, each with a number that follows from its content."""
    for ids, texts in exchange.text_blocks(batches, BLOCK_BYTES):
        table = pa.table({"doc_id": ids, "text": texts.fill_null("")})
        digest = hashlib.blake2b(ids.tobytes(), digest_size=8)
        for piece in textarrays.text_slices(texts, SLICE_BYTES):
            digest.update(piece.bounds.tobytes())
            digest.update(piece.data)
        yield int.from_bytes(digest.digest(), "little", signed=True), table


def _ask(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """The different words and pairs of each block, by shard."""
    for number, table in _blocks(batches):
        half = half_of(table["doc_id"].to_numpy())
        pieces = textarrays.text_slices(table["text"].combine_chunks(), SLICE_BYTES)
        block = _block([_chain(textarrays.words_of(piece), half[piece.first : piece.first + len(piece.bounds) - 1]) for piece in pieces])
        parts = zip(_name_shards(block.names, shards), exchange.by_shard(shards, block.prints % shards))
        rows = [
            {"shard": shard, "block": number, "words": _pack(block.names[w]), "pairs": _pack(block.prints[p])}
            for shard, (w, p) in enumerate(parts)
            if len(w) or len(p)
        ]
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("shard", pa.int32()), ("block", pa.int64()), ("words", pa.binary()), ("pairs", pa.binary())]))


def _look_up(asked: np.ndarray, keys: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    """Counts of the keys asked for, 0 where there are none; ``keys`` are sorted."""
    at = np.searchsorted(keys, asked)
    hit = np.r_[keys, -1][at] == asked
    return [np.where(hit, np.r_[column, 0][at], 0) for column in columns]


def _answer(asked: pa.Table, known: pa.Table) -> pa.Table:
    """A shard's counts for every block, in the order asked."""
    none = np.zeros(0, dtype=np.int64)
    pairs, words = (none,) * 2, (none,) * 6
    for kind, data in zip(known["kind"].to_pylist(), known["data"]):
        if kind == PAIRS:
            pairs = _unpack(data.as_py(), 2)
        else:
            words = _unpack(data.as_py(), 6)
    rows = []
    for k in range(len(asked)):
        row = {name: asked[name][k].as_py() for name in asked.column_names}
        facts = _look_up(_unpack(row["words"], 1)[0], *words)
        rows.append({**row, "words": _pack(*facts), "pairs": _pack(*_look_up(_unpack(row["pairs"], 1)[0], *pairs))})
    textarrays.give_back_memory()
    return pa.Table.from_pylist(rows, schema=pa.schema([("shard", pa.int32()), ("block", pa.int64()), ("words", pa.binary()), ("pairs", pa.binary())]))


def _send_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for number, table in _blocks(batches):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as out:
            out.write_table(table)
        yield pa.RecordBatch.from_pylist([{"block": number, "texts": zstandard.compress(sink.getvalue(), 3)}], schema=pa.schema([("block", pa.int64()), ("texts", pa.binary())]))


def _log2(values: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log2(values)


def _rate(texts: pa.Table, answers: pa.Table, shards: int, letters: np.ndarray, weights: Weights) -> pa.Table:
    """Words, symbols and log2 probability of every document of a block."""
    known = {row["shard"]: row for row in answers.to_pylist()}
    results = []
    for sent in texts["texts"]:
        table = pa.ipc.open_stream(zstandard.decompress(sent.as_py())).read_all()
        half = half_of(table["doc_id"].to_numpy())
        chains, spelled, n_words, symbols = [], [], [], []
        for piece in textarrays.text_slices(table["text"].combine_chunks(), SLICE_BYTES):
            words, gram, begins = _spellings(piece)
            chains.append(_chain(words, half[piece.first : piece.first + len(piece.bounds) - 1]))
            spelled.append(_spelled(gram, begins, letters))
            n_words.append(np.diff(words.bounds))
            symbols.append(np.diff(np.r_[begins, len(gram)][words.bounds]))
        block = _block(chains)
        facts, times = np.zeros((5, len(block.names)), dtype=np.int64), np.zeros(len(block.prints), dtype=np.int64)
        for shard, (w, p) in enumerate(zip(_name_shards(block.names, shards), exchange.by_shard(shards, block.prints % shards))):
            if len(w) or len(p):
                if shard not in known:
                    raise ValueError("the documents came in another order when read again; write them to a table first")
                facts[:, w] = _unpack(known[shard]["words"], 5)
                times[p] = _unpack(known[shard]["pairs"], 1)[0]
        followed, one, two, more, contexts = facts
        whole = np.maximum(followed, 1)
        held = np.where(followed > 0, (one * weights.pairs[1] + two * weights.pairs[2] + more * weights.pairs[3]) / whole, 1)
        judge = block.names & 1
        own = _log2((contexts - weights.words[np.minimum(contexts, 3)]) / weights.total[judge])
        share = _log2((times - weights.pairs[np.minimum(times, 3)]) / whole[block.before])
        of = block.pair_of
        after = block.after[of]
        alone = np.logaddexp2(own[after], np.concatenate(spelled) + weights.rest[judge[after]])
        bits = np.logaddexp2(share[of], _log2(held)[block.before[of]] + alone)
        n_words = np.concatenate(n_words)
        bounds = np.r_[0, np.cumsum(n_words)]
        sums = np.diff(np.r_[0, np.cumsum(bits)][bounds])
        results.append(pa.table({"doc_id": table["doc_id"], "n_words": n_words, "symbols": np.concatenate(symbols), "bits": sums}))
    textarrays.give_back_memory()
    return pa.concat_tables(results) if results else pa.table({"doc_id": pa.array([], pa.int64()), "n_words": pa.array([], pa.int64()), "symbols": pa.array([], pa.int64()), "bits": pa.array([], pa.float64())})


def _spell(batches: Iterator[pa.RecordBatch], letters: np.ndarray, rest: float) -> Iterator[pa.RecordBatch]:
    """Log2 probability of every text as if none of its words were known."""
    for batch in batches:
        bits, n_words, symbols = np.zeros(len(batch)), np.zeros(len(batch), dtype=np.int64), np.zeros(len(batch), dtype=np.int64)
        for piece in textarrays.text_slices(batch.column("text"), SLICE_BYTES):
            words, gram, begins = _spellings(piece)
            at = slice(piece.first, piece.first + len(piece.bounds) - 1)
            n_words[at] = np.diff(words.bounds)
            bits[at] = np.diff(np.r_[0, np.cumsum(_spelled(gram, begins, letters))][words.bounds]) + n_words[at] * rest
            symbols[at] = np.diff(np.r_[begins, len(gram)][words.bounds])
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(n_words), pa.array(symbols), pa.array(bits)], names=["lang", "n_words", "symbols", "bits"])


def score(docs: DataFrame, letters: np.ndarray, known: DataFrame, weights: Weights) -> DataFrame:
    """``doc_id``, ``lang``, ``n_words`` and ``perplexity`` per byte for every document."""
    shards = exchange.shard_count(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(letters)
    rate = lambda sent, counts: _rate(sent, counts, shards, shared.value, weights)

    def judge(texts: DataFrame) -> DataFrame:
        asked = texts.mapInArrow(lambda batches: _ask(batches, shards), "shard int, block long, words binary, pairs binary")
        answers = asked.groupBy("shard").cogroup(known.groupBy("shard")).applyInArrow(_answer, "shard int, block long, words binary, pairs binary")
        blocks = texts.mapInArrow(_send_texts, "block long, texts binary")
        return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(rate, "doc_id long, n_words long, symbols long, bits double")

    texts = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    portion = F.pmod(F.xxhash64("doc_id"), F.lit(PORTIONS))
    rated = reduce(DataFrame.union, [stored(judge(texts.where(portion == k)), "perplexity") for k in range(PORTIONS)])
    # Rows without an identifier can't be told apart by it, so each gets a number of its own.
    spell = lambda batches: _spell(batches, shared.value, float(weights.rest[0]))
    alone = docs.where("doc_id IS NULL").select("lang", "text").mapInArrow(spell, "lang string, n_words long, symbols long, bits double")
    alone = alone.withColumn("alone", F.monotonically_increasing_id())
    languages = docs.where("doc_id IS NOT NULL").select("doc_id", "lang")
    whole = languages.unionByName(rated, allowMissingColumns=True).unionByName(alone, allowMissingColumns=True).groupBy("doc_id", "alone")
    summed = whole.agg(F.min("lang").alias("lang"), *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("n_words", "symbols", "bits")))
    return summed.select("doc_id", "lang", "n_words", F.when(F.col("n_words") > 0, F.pow(F.lit(2.0), -F.col("bits") / F.col("symbols"))).alias("perplexity"))


def classify(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Perplexity, language threshold and ``kept`` for every document; ``trusted_ids`` names the trusted ones."""
    trusted_ids = trusted_ids.select("doc_id").where(F.col("doc_id").isNotNull()).distinct()
    scores = cut_lineage(score(docs, *fit(docs, trusted_ids)))
    trusted = scores.join(trusted_ids, "doc_id")
    limit = F.percentile_approx("perplexity", KEPT_SHARE, 10_000)
    by_language = trusted.groupBy(F.col("lang").alias("of")).agg(limit.alias("own"))
    overall = trusted.agg(limit.alias("all")).first()["all"]
    threshold = F.coalesce("own", F.lit(overall if overall is not None else float("inf")))
    return (
        scores.join(by_language, F.col("lang").eqNullSafe(F.col("of")), "left")
        .withColumn("threshold", threshold)
        .select("doc_id", "lang", "n_words", "perplexity", "threshold", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False)).alias("kept"))
    )
