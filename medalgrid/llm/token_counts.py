"""Count the tokens of texts with a compiled byte-level BPE tokenizer, without building the tokens.

Two deterministic transducers run one after the other. The first marks where
words start; it needs two characters of context to each side. The second reads
bytes, starts afresh at every word, and its transitions say by how many tokens
the word so far has grown or shrunk. Its state after some bytes is what later
bytes can still change: every vocabulary entry that may be under way, with the
last token before it. Transitions are compiled when a text first takes them.

Texts are laid end to end and cut into chunks, which all advance together. A
chunk in which a word starts maps every entering state to one leaving state;
the others (inside very long words) map states on. The maps are composed along
the chunks until no entering state changes, and a running sum over the
transitions gives the counts of all texts.

Defined results for odd input: a null or empty text has no bytes and no tokens;
rows may repeat, and a null ``doc_id`` stays null; columns besides ``doc_id``
and ``text`` are left out.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from medalgrid.llm import textarrays

CHUNK = 256
#: Bytes of text that advance together.
SLICE_BYTES = 4 << 20
#: States after which a worker starts its transition table anew, which bounds its memory.
MAX_STATES = 400_000
#: Rounds of composing chunk maps in parallel before the rest of a very long word is walked in order.
ROUNDS = 8

_EDGE, _BLANK, _WHITE, _LETTER, _DIGIT, _OTHER = range(6)
_STATE_BITS, _GAIN_BITS = 20, 8
_NO_GAIN = 1 << (_GAIN_BITS - 1)
_TOKEN_BITS = 24
_NO_TOKEN = (1 << _TOKEN_BITS) - 1
_WAY_BITS = _TOKEN_BITS + _GAIN_BITS
_LEAD = (1 << _GAIN_BITS) - 1


class Tokenizer(NamedTuple):
    """What a byte-level BPE file says: tokens in bytes, merges by rank, and texts that are tokens wherever they occur."""

    source: str
    tokens: list[bytes]
    merges: list[tuple[bytes, bytes]]
    special: list[bytes]


def _byte_of_letter() -> dict[str, int]:
    """Byte-level files write printable Latin-1 bytes as themselves and the others as letters from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


def read_tokenizer(path: str) -> Tokenizer:
    """Read a byte-level BPE tokenizer file that splits words by its standard pattern and changes no text."""
    with open(path, encoding="utf-8") as file:
        source = file.read()
    spec = json.loads(source)
    splitter, added = spec["pre_tokenizer"] or {}, spec["added_tokens"]
    plain = splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter["add_prefix_space"]
    options = ("single_word", "lstrip", "rstrip", "normalized")
    if not plain or spec["normalizer"] or spec["model"]["type"] != "BPE" or any(token[o] for token in added for o in options):
        raise ValueError("the file has to hold a byte-level BPE tokenizer that leaves texts as they are")
    letters, special = _byte_of_letter(), {token["content"] for token in added}
    as_bytes = lambda token: bytes(map(letters.__getitem__, token))
    pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in spec["model"]["merges"])
    tokens = [as_bytes(token) for token in spec["model"]["vocab"] if token not in special]
    return Tokenizer(source, tokens, [(as_bytes(a), as_bytes(b)) for a, b in pairs], [token.encode() for token in special])


class WordStarts:
    """Marks the bytes at which the tokenizer's pattern starts a word."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        from tokenizers import Tokenizer as Library

        self._split = Library.from_str(tokenizer.source).pre_tokenizer.pre_tokenize_str
        self._kinds = np.full(0x110000, _EDGE, dtype=np.uint8)
        self._learn(np.arange(128))

    def _learn(self, points: np.ndarray) -> None:
        """Ask the library what kind a character is: it joins a word of its own kind."""
        for point in points.tolist():
            joins = (kind for kind, mate in ((_LETTER, "a"), (_DIGIT, "1"), (_OTHER, "!")) if len(self._split(mate + chr(point))) == 1)
            self._kinds[point] = next(joins, _WHITE)
        self._kinds[ord(" ")] = _BLANK

    def mark(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """True for each byte of ``data`` that starts a word; texts begin and end at ``bounds``."""
        points, places = data, None
        if data.max(initial=0) > 127:
            points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
            places = np.flatnonzero((data & 0xC0) != 0x80)
            bounds = np.searchsorted(places, bounds)
        kinds = self._kinds[points]
        if (kinds == _EDGE).any():
            self._learn(np.unique(points[kinds == _EDGE]))
            kinds = self._kinds[points]
        starts = self._starts(points, kinds, bounds)
        if places is None:
            return starts
        marked = np.zeros(len(data), dtype=bool)
        marked[places[starts]] = True
        return marked

    @staticmethod
    def _starts(points: np.ndarray, kinds: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        n = len(kinds)
        inner = bounds[bounds < n]
        before, after = np.r_[np.uint8(_EDGE), kinds[:-1]], np.r_[kinds[1:], np.uint8(_EDGE)]
        before[inner] = _EDGE
        after[inner[inner > 0] - 1] = _EDGE
        white, white_before = (kinds == _BLANK) | (kinds == _WHITE), (before == _BLANK) | (before == _WHITE)
        # Of several white-space characters before a word, the last one stands apart, and a blank joins the word.
        apart = white & (~white_before | (after >= _LETTER))
        starts = (before == _EDGE) | apart | (~white & ((before == _WHITE) | (~white_before & (before != kinds))))
        # English endings such as 's and 'll are words of their own where an apostrophe starts a word.
        marks = np.flatnonzero(starts & (points == ord("'")) & (after != _EDGE))
        one = points[marks + 1]
        two = np.where(after[marks + 1] != _EDGE, points[np.minimum(marks + 2, n - 1)], 0)
        letters = np.where(np.isin(one, [ord(c) for c in "stmd"]), 1, 0)
        for first, second in ("re", "ve", "ll"):
            letters[(one == ord(first)) & (two == ord(second))] = 2
        marks, letters = marks[letters > 0], letters[letters > 0]
        starts[marks + 1] = False
        ends = marks + letters + 1
        starts[ends[ends < n]] = True
        return starts


class TokenCounter:
    """The transducer over bytes, compiled as far as texts have needed it."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.word_starts = WordStarts(tokenizer)
        self.special = tokenizer.special
        ids = {token: k for k, token in enumerate(tokenizer.tokens)}
        self._ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(tokenizer.merges)}
        self._made = {ids[a + b]: (rank, ids[a], ids[b]) for rank, (a, b) in reversed([*enumerate(tokenizer.merges)])}
        if any(self._rank(part) >= rank for rank, *parts in self._made.values() for part in parts):
            raise ValueError("merges have to come after those that make their parts")
        self._children: list[dict[int, int]] = [{}]
        self._token_at = [-1]
        for token, k in ids.items():
            if len(token) > 1 and (k not in self._made or not self._stay_apart(*self._made[k])):
                continue  # no text is ever merged into this token
            node = 0
            for byte in token:
                node = self._children[node].setdefault(byte, len(self._children))
                if node == len(self._children):
                    self._children.append({})
                    self._token_at.append(-1)
            self._token_at[node] = k
        if len(self._children[0]) != 256:
            raise ValueError("every byte has to be a token")
        self._forget()

    def _forget(self) -> None:
        start = (_NO_TOKEN << _GAIN_BITS | _NO_GAIN,)
        self._states, self._ids = [start], {start: 0}
        self._fitting: dict[tuple[int, int], bool] = {}
        self._compiled = 0
        self._table = np.full(1 << 18, -1, dtype=np.int64)

    def _rank(self, token: int) -> int:
        return self._made[token][0] if token in self._made else -1

    def _stay_apart(self, until: int, left: int, right: int) -> bool:
        """Whether no merge joins the touching ends of two tokens before merge ``until``.

        Undoes the latest merge of either token, step by step: its two ends at each time
        must not have an earlier merge. Among merges of one rank, the leftmost comes first.
        """
        while True:
            a, b = self._rank(left), self._rank(right)
            if max(a, b) < 0:
                return True
            if a > b:
                until, left = a, self._made[left][2]
            else:
                until, right = b + 1, self._made[right][1]
            if self._ranks.get((left, right), until) < until:
                return False

    def _fits(self, left: int, right: int) -> bool:
        if left == _NO_TOKEN:
            return True
        known = self._fitting.get((left, right))
        if known is None:
            known = (left, right) not in self._ranks and self._stay_apart(len(self._ranks), left, right)
            self._fitting[left, right] = known
        return known

    def _compile(self, key: int) -> int:
        """Work out the transition from a state by a byte, as a table entry.

        A state lists ways to go on, each packed into one number: a vocabulary node, the last token
        before it, and how many tokens fewer there were up to that one than there are now.
        Exactly one of the tokens that end with the new byte fits behind the token before it.
        """
        state, byte = key >> 8, key & 255
        children, tokens = self._children, self._token_at
        going, last, gain = [], -1, 0
        for way in self._states[state]:
            node = children[way >> _WAY_BITS].get(byte)
            if node is None:
                continue
            token = tokens[node]
            if last < 0 <= token and self._fits(way >> _GAIN_BITS & _NO_TOKEN, token):
                last, gain = token, 1 + _NO_GAIN - (way & _LEAD)
            if children[node]:
                going.append(node << _WAY_BITS | way & ((1 << _WAY_BITS) - 1))
        found = (*(way + gain for way in going), last << _GAIN_BITS | _NO_GAIN)
        to = self._ids.setdefault(found, len(self._states))
        if to == len(self._states):
            self._states.append(found)
            if to >> _STATE_BITS:
                raise OverflowError("a slice of text needs too many states")
        return key << (_STATE_BITS + _GAIN_BITS) | to << _GAIN_BITS | gain + _NO_GAIN

    def _learn(self, keys: np.ndarray) -> None:
        """Compile the transitions of new keys and add them to the table, which stays half empty."""
        entries = np.array([self._compile(key) for key in keys.tolist()])
        self._compiled += len(entries)
        if 2 * self._compiled > len(self._table):
            entries = np.r_[self._table[self._table >= 0], entries]
            self._table = np.full(1 << (4 * self._compiled).bit_length(), -1, dtype=np.int64)
        slots = self._slots(entries >> (_STATE_BITS + _GAIN_BITS))
        while len(entries):
            free = self._table[slots] < 0
            self._table[slots[free]] = entries[free]
            waiting = self._table[slots] != entries
            entries, slots = entries[waiting], (slots[waiting] + 1) % len(self._table)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        bits = len(self._table).bit_length() - 1
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.int64)

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        slots = self._slots(keys)
        found = self._table[slots]
        while len(other := np.flatnonzero((found >= 0) & (found >> (_STATE_BITS + _GAIN_BITS) != keys))):
            slots[other] = (slots[other] + 1) % len(self._table)
            found[other] = self._table[slots[other]]
        return found

    def _advance(self, data: np.ndarray, fresh: np.ndarray, gains: np.ndarray, begins: np.ndarray, ends: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Read data[begin:end] from each state, all side by side; note the gains and return the leaving states."""
        order = np.argsort(begins - ends, kind="stable")
        begins, sizes, states = begins[order], (ends - begins)[order], states[order]
        for k in range(int(sizes.max(initial=0))):
            running = int(np.searchsorted(-sizes, -k, "left"))
            at = begins[:running] + k
            keys = np.where(fresh[at], 0, states[:running]) << 8 | data[at]
            found = self._look_up(keys)
            if len(missing := np.flatnonzero(found < 0)):
                self._learn(np.unique(keys[missing]))
                found[missing] = self._look_up(keys[missing])
            gains[at] = (found & ((1 << _GAIN_BITS) - 1)) - _NO_GAIN
            states[:running] = found >> _GAIN_BITS & ((1 << _STATE_BITS) - 1)
        left = np.empty_like(states)
        left[order] = states
        return left

    def _gains(self, data: np.ndarray, fresh: np.ndarray) -> np.ndarray:
        """By how many tokens each byte lengthens the text before it."""
        gains = np.zeros(len(data), dtype=np.int64)
        begins = np.arange(0, len(data), CHUNK)
        ends = np.minimum(begins + CHUNK, len(data))
        words = np.flatnonzero(fresh)
        firsts = np.minimum(np.r_[words, len(data)][np.searchsorted(words, begins)], ends)
        constant = firsts < ends
        # Chunks inside one word start from a guess, which is put right below.
        leaving = self._advance(data, fresh, gains, np.where(constant, firsts, begins), ends, np.zeros(len(begins), dtype=np.int64))
        entering = np.zeros_like(leaving)
        changed = np.arange(1, len(begins))
        for _ in range(ROUNDS):
            changed = changed[(entering[changed] != leaving[changed - 1]) & (begins[changed] < firsts[changed])]
            if not len(changed):
                return gains
            entering[changed] = leaving[changed - 1]
            left = self._advance(data, fresh, gains, begins[changed], firsts[changed], entering[changed])
            inside = ~constant[changed]
            leaving[changed[inside]] = left[inside]
            changed = changed[inside & (changed + 1 < len(begins))] + 1
        for first in changed.tolist():
            self._walk(data, gains, first, begins, firsts, entering, leaving)
        return gains

    def _walk(self, data: np.ndarray, gains: np.ndarray, chunk: int, begins: np.ndarray, firsts: np.ndarray, entering: np.ndarray, leaving: np.ndarray) -> None:
        """Put the chunks of one very long word right in their order, by the maps of repeated contents."""
        maps: dict[tuple[bytes, int], tuple[int, np.ndarray]] = {}
        fresh = np.zeros(CHUNK, dtype=bool)
        while chunk < len(begins) and begins[chunk] < firsts[chunk] and entering[chunk] != leaving[chunk - 1]:
            state, piece = int(leaving[chunk - 1]), data[begins[chunk] : firsts[chunk]]
            if (known := maps.get((piece.tobytes(), state))) is None:
                gained = np.zeros(len(piece), dtype=np.int64)
                left = self._advance(piece, fresh, gained, np.array([0]), np.array([len(piece)]), np.array([state]))
                known = maps[piece.tobytes(), state] = int(left[0]), gained
            entering[chunk] = state
            gains[begins[chunk] : firsts[chunk]] = known[1]
            if chunk + 1 < len(begins) and firsts[chunk] == begins[chunk + 1]:
                leaving[chunk] = known[0]
            chunk += 1

    def count(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Tokens of each text in ``data``, where text k lies between bounds k and k + 1."""
        extra = np.zeros(len(bounds), dtype=np.int64)
        whole = data.tobytes()
        cuts = sorted((at, len(token)) for token in self.special for at in _places(whole, token, bounds))
        if cuts:
            # A special text is one token, and the texts beside it are split as if it were their end.
            places, sizes = np.array(cuts).T
            extra = np.searchsorted(places, bounds)
            gone = np.zeros(len(data) + 1, dtype=np.int64)
            np.add.at(gone, places, 1)
            np.add.at(gone, places + sizes, -1)
            kept = np.cumsum(gone[:-1]) == 0
            moved = np.r_[0, np.cumsum(kept)]
            data, bounds, edges = data[kept], moved[bounds], np.union1d(moved[bounds], moved[places])
        else:
            edges = np.unique(bounds)
        if len(self._states) > MAX_STATES:
            self._forget()
        sums = np.r_[0, np.cumsum(self._gains(data, self.word_starts.mark(data, edges)))] if len(data) else np.zeros(1, dtype=np.int64)
        return np.diff(sums[bounds]) + np.diff(extra)


def _places(data: bytes, token: bytes, bounds: np.ndarray) -> Iterator[int]:
    """Where ``token`` stands in one text, from left to right without overlaps."""
    at = data.find(token)
    while at >= 0:
        inside = np.searchsorted(bounds, at, "right") == np.searchsorted(bounds, at + len(token), "left")
        if inside:
            yield at
        at = data.find(token, at + (len(token) if inside else 1))


_counters: dict[str, TokenCounter] = {}


def _counter(tokenizer: Tokenizer) -> TokenCounter:
    """One counter for each worker process, so that compiled transitions outlive a task."""
    if tokenizer.source not in _counters:
        _counters.clear()
        _counters[tokenizer.source] = TokenCounter(tokenizer)
    return _counters[tokenizer.source]


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes`` and ``n_tokens``. The driver reads the tokenizer file."""
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for batch in batches:
            sizes, tokens = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
            for texts in textarrays.text_slices(batch.column("text"), SLICE_BYTES):
                sizes.append(np.diff(texts.bounds))
                tokens.append(counter.count(texts.data, texts.bounds))
            columns = [batch.column("doc_id"), pa.array(np.concatenate(sizes)), pa.array(np.concatenate(tokens))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
