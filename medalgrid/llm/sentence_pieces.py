"""Exact BPE encoding and decoding with a SentencePiece vocabulary.

The encoder does not replay merges over a text. It walks from left to right,
takes the longest vocabulary piece at each place (found by an Aho-Corasick
automaton) and accepts it when it can stand beside the piece before it: merging
the two pieces' joined text again must give back those two pieces. Where no
piece fits, the place is marked in a bitfield and the walk steps back. The
result is the one that merging by rank gives.

Pieces never reach across the start of a word, so texts are encoded word by
word and repeated words are looked up. Characters outside the vocabulary become
byte pieces.

Defined results for odd input: a null text reads as an empty one, which has no
pieces besides the end piece; an existing column with the output's name is
replaced; all other columns pass through.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from medalgrid.llm import textarrays

SPACE = "▁"
#: Entries kept in a task's word table and in its table of piece pairs.
MAX_KNOWN = 250_000
#: Characters of text that are turned into piece lists at a time.
SLICE_CHARS = 1 << 21


class Vocabulary(NamedTuple):
    """Pieces and scores by id, the ids of the 256 byte pieces, and the end id."""

    pieces: list[str]
    scores: list[float]
    byte_ids: list[int]
    control: frozenset[int]
    end: int


def read_vocabulary(model_path: str) -> Vocabulary:
    """Read a BPE model file with byte fallback and no normalisation rules."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    ids = range(model.get_piece_size())
    pieces = [model.id_to_piece(i) for i in ids]
    byte_ids = [i for i in ids if model.is_byte(i)]
    byte_ids.sort(key=lambda i: int(pieces[i][1:-1], 16))
    if len(byte_ids) != 256 or model.normalize("½  á") != f"{SPACE}½{SPACE}{SPACE}á":
        raise ValueError("the model has to have byte pieces and to keep texts as they are")
    control = frozenset(i for i in ids if model.is_control(i) or model.is_unknown(i))
    return Vocabulary(pieces, [model.get_score(i) for i in ids], byte_ids, control, model.eos_id())


class Encoder:
    """Turns texts into piece ids and back."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        special = vocabulary.control | set(vocabulary.byte_ids)
        self.ids = {piece: i for i, piece in enumerate(vocabulary.pieces) if i not in special}
        if any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in self.ids):
            raise ValueError("pieces may not hold a word's start after its first letters")
        self.characters = frozenset(piece for piece in self.ids if len(piece) == 1)
        # Read backwards, matches that end at a place are the pieces that start there.
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece[::-1], (len(piece), i))
        self.automaton.make_automaton()
        self.shorter = {i: self._next_shorter(piece) for piece, i in self.ids.items()}
        self.lengths = [len(piece) for piece in vocabulary.pieces]
        self.words: dict[str, tuple[int, ...]] = {}
        self.fitting: dict[tuple[int, int], bool] = {}
        self.split = re.compile(f"\n|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+").findall
        self.bytes = [piece.replace(SPACE, " ").encode() for piece in vocabulary.pieces]
        for value, i in enumerate(vocabulary.byte_ids):
            self.bytes[i] = bytes([value])
        for i in vocabulary.control:
            self.bytes[i] = b""

    def _next_shorter(self, piece: str) -> int | None:
        return next((self.ids[piece[:n]] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.ids), None)

    def merge(self, text: str) -> list[str]:
        """Join the best-scored adjacent parts, leftmost first, until none can be joined."""
        parts = list(text)
        while True:
            best = max(
                ((self.vocabulary.scores[self.ids[a + b]], -k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ids),
                default=None,
            )
            if best is None:
                return parts
            parts[-best[1] : 2 - best[1]] = ["".join(parts[-best[1] : 2 - best[1]])]

    def fits(self, left: int, right: int) -> bool:
        """Whether two pieces can stand side by side in an encoding."""
        known = self.fitting.get((left, right))
        if known is None:
            pair = [self.vocabulary.pieces[left], self.vocabulary.pieces[right]]
            if len(self.fitting) >= MAX_KNOWN:
                self.fitting.clear()
            known = self.fitting[left, right] = self.merge("".join(pair)) == pair
        return known

    def _known_run(self, run: str) -> list[int]:
        """Encode a run of vocabulary characters by backtracking."""
        if (whole := self.ids.get(run)) is not None:
            return [whole]
        size = len(run)
        longest = [(0, 0)] * size
        for end, match in self.automaton.iter(run[::-1]):
            if match > longest[size - 1 - end]:
                longest[size - 1 - end] = match
        taken: list[int] = []
        place, failed = 0, 0
        piece: int | None = longest[0][1]
        while place < size:
            while piece is not None:
                end = place + self.lengths[piece]
                if not failed >> end & 1 and (not taken or self.fits(taken[-1], piece)):
                    break
                piece = self.shorter[piece]
            if piece is not None:
                taken.append(piece)
                place = end
                piece = longest[place][1] if place < size else None
            else:
                failed |= 1 << place
                piece = taken.pop()
                place -= self.lengths[piece]
                piece = self.shorter[piece]
        return taken

    def _word(self, word: str) -> tuple[int, ...]:
        if self.characters.issuperset(word):
            ids = self._known_run(word)
        else:
            ids = []
            for known, run in groupby(word, self.characters.__contains__):
                part = "".join(run)
                ids += self._known_run(part) if known else [self.vocabulary.byte_ids[b] for b in part.encode()]
        if len(self.words) >= MAX_KNOWN:
            self.words.clear()
        self.words[word] = found = tuple(ids)
        return found

    def encode(self, text: str) -> list[int]:
        """Ids of a text's pieces, the end id last."""
        if not text:
            return [self.vocabulary.end]
        known = self.words
        parts = [known.get(word) or self._word(word) for word in self.split(SPACE + text.replace(" ", SPACE))]
        return [*chain.from_iterable(parts), self.vocabulary.end]

    def decode(self, ids: Iterable[int]) -> str:
        """Text of a list of ids, without the space that encoding put in front."""
        text = b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    columns = {n: c for n, c in zip(batch.schema.names, batch.columns) if n != name}
    return pa.RecordBatch.from_pydict(columns | {name: values})


def _schema(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([*(f for f in df.schema if f.name != name), T.StructField(name, kind)])


_encoders: dict[int, Encoder] = {}


def _encoder(vocabulary: Vocabulary) -> Encoder:
    """One encoder for each worker process, so that word tables outlive a task."""
    key = hash((tuple(vocabulary.pieces), vocabulary.end))
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(vocabulary)
    return _encoders[key]


def encode_texts(docs: DataFrame, model_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the piece ids of every text, an end id last. The driver reads the model file."""
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(model_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            sizes, flat, waiting = [0], [], []
            for value in batch.column(text):
                found = encoder.encode(value.as_py() or "")
                sizes.append(len(found))
                waiting += found
                if len(waiting) >= SLICE_CHARS:
                    flat.append(np.array(waiting, dtype=np.int32))
                    waiting = []
            flat.append(np.array(waiting, dtype=np.int32))
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(np.concatenate(flat)))
            yield _with_column(batch, ids, lists)
        textarrays.give_back_memory()

    return docs.mapInArrow(run, _schema(docs, ids, T.ArrayType(T.IntegerType())))


def decode_ids(df: DataFrame, model_path: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text that each list of piece ids stands for; a null list gives ''."""
    shared = df.sparkSession.sparkContext.broadcast(read_vocabulary(model_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            texts = [encoder.decode(() if value.values is None else value.values.to_numpy().tolist()) for value in batch.column(ids)]
            yield _with_column(batch, text, pa.array(texts, pa.string()))

    return df.mapInArrow(run, _schema(df, text, T.StringType()))
