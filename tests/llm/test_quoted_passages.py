"""Benchmark passages quoted in documents: changed case, line breaks, edits and partial quotes. All texts are made up."""

from __future__ import annotations

import random

from medalgrid.llm import decontamination


def _distance_inside(piece: str, text: str) -> int:
    """Fewest edits that turn some stretch of ``text`` into ``piece``."""
    row = [0] * (len(text) + 1)
    for k, letter in enumerate(piece, 1):
        above, row = row, [k]
        for at, other in enumerate(text, 1):
            row.append(min(above[at] + 1, row[-1] + 1, above[at - 1] + (letter != other)))
    return min(row)


def _holds(passage: str, text: str) -> bool:
    """Whether a text holds a piece of 60 letters, or a shorter passage, within 5 % of edits."""
    plain = lambda s: " ".join(s.lower().split())
    passage, text = plain(passage), plain(text)
    if len(passage) < 25:
        return f" {passage} " in f" {text} "
    starts = {*range(0, max(len(passage) - 60, 0), 30), max(len(passage) - 60, 0)}
    pieces = {passage[k : k + 60] for k in starts} | ({passage} if len(passage) < 120 else set())
    return any(_distance_inside(piece, text) <= int(len(piece) * 0.05) for piece in pieces)


def test_quotes_against_edit_distance(spark):
    rng = random.Random(11)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passages = [prose(n) for n in (2, 4, 7, 10, 13, 25, 60)]

    def edited(text: str, n: int) -> str:
        letters = list(text)
        for _ in range(n):
            letters[rng.randrange(len(letters))] = rng.choice(["", "x", "yz"])
        return "".join(letters)

    changes = [str.title, str.upper, lambda t: t.replace(" ", "\n"), lambda t: t[: len(t) * 3 // 4], lambda t: t[len(t) // 3 :]]
    changes += [lambda t, n=n: edited(t, n) for n in (1, 2, 4, 7, 12)]
    texts = [f"{prose(20)} {change(passage)} {prose(20)}" for passage in passages for change in changes]
    texts += [prose(80), "", passages[0], passages[0] + "x", passages[5].title()]
    docs = spark.createDataFrame([*enumerate(texts), (len(texts), None)], "doc_id long, text string").repartition(3)
    items = [*enumerate(passages), (7, None), (8, " \n"), (9, passages[4].upper())]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {row.doc_id: row.item_ids for row in decontamination.find_passages(docs, benchmark).collect()}
    want = {d: [k for k, p in items if (p or "").strip() and _holds(p, text)] for d, text in enumerate(texts)}
    assert found == want | {len(texts): []}
    assert sum(map(len, want.values())) > 40


def test_letters_beyond_a_to_z_lose_their_case(spark):
    passage = "Élève Ökonom señor Ñandú über straße crème brûlée déjà vu façade"
    docs = spark.createDataFrame([(1, passage.lower()), (2, passage.title()), (3, "nothing of the kind here")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, passage)], "item_id long, text string")
    assert {r.doc_id: r.item_ids for r in decontamination.find_passages(docs, benchmark).collect()} == {1: [5], 2: [5], 3: []}
