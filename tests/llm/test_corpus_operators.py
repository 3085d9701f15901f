"""Corpus operators against brute force, exact round trips and planted cases.

All texts are made up for the tests; several are deliberately odd or corrupted.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from medalgrid.llm import (
    decontamination,
    language_model,
    line_templates,
    near_duplicates,
    quality_rules,
    repeated_passages,
    repeated_strings,
    sentence_pieces,
    textarrays,
    tool_calls,
    warc,
)
from medalgrid.llm.components import components
from medalgrid.llm.suffix_order import suffix_order, suffix_ranks
from medalgrid.session import new_run_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, spans int, kept string"


def _texts() -> list[str | None]:
    """Copies, near copies, shared passages and odd texts."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    base, passage = prose(120), prose(30)
    changed = base.split(" ")
    changed[60] = "changed"
    texts = [base, base, " ".join(changed), f"{prose(40)}\n{passage} {prose(20)}", f"{passage}\t{prose(50)}", "loop " * 300, "loop " * 90]
    texts += [None, "", " \n ", "one", "a\x0bb\x0cc d", "x" * 400, "y" + "x" * 200, prose(4000), base[200:]]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None if i % 5 == 0 else "en", i, "clash") for i, text in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[1]], DOCS).repartition(3)


def _covered(items, size: int, owner: dict, doc: int) -> list[bool]:
    gone = [False] * len(items)
    for k in range(len(items) - size + 1):
        if owner[tuple(items[k : k + size])] < doc:
            gone[k : k + size] = [True] * size
    return gone


def _owners(texts: list, size: int) -> dict:
    owner: dict = {}
    for doc, items in enumerate(texts):
        for k in range(len(items) - size + 1):
            owner.setdefault(tuple(items[k : k + size]), doc)
    return owner


def test_repeated_passages_against_brute_force(docs):
    words = [WORD.findall(text or "") for text in _texts()]
    owner = _owners(words, 13)
    got = repeated_passages.remove_repeated_passages(docs).collect()
    assert len(got) == len(words) + 1
    for row in got:
        gone = _covered(words[row.doc_id], 13, owner, row.doc_id)
        kept = " ".join(w for w, g in zip(words[row.doc_id], gone) if not g)
        assert (row.n_words, row.n_removed, row.kept_text) == (len(gone), sum(gone), kept)


def test_different_words_around_a_frequent_phrase_stay(spark):
    """Two passages around one phrase whose hashes agree in their upper half are still different."""
    phrases = [" ".join(f"p{k}x{j}" for j in range(repeated_passages.ANCHOR)) for k in range(2000)]
    words = textarrays.words_of(next(textarrays.text_slices(pa.array(phrases))))
    phrase = phrases[int(np.argmin(textarrays.span_hashes(words.hashes, words.bounds[:-1], words.bounds[1:])))]
    texts = [f"{phrase} a{k} b{k} c{k} d{k} e{k} f{k}" for k in range(400_000)]
    frames, anchors, docs, _ = repeated_passages._frames(np.arange(len(texts)), pa.array(texts, pa.large_string()))
    order = np.lexsort((frames, anchors))
    frames, anchors, docs = frames[order], anchors[order], docs[order]
    alike = np.flatnonzero((anchors[1:] == anchors[:-1]) & (frames[1:] >> np.uint64(32) == frames[:-1] >> np.uint64(32)))
    rows = [(int(k), texts[k]) for k in sorted({*docs[alike], *docs[alike + 1]})]
    assert rows
    got = repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.kept_text for r in got} == dict(rows)


def test_repeated_strings_against_brute_force(docs):
    data = [(text or "").encode() for text in _texts()]
    owner = _owners(data, 50)
    for row in repeated_strings.remove_repeated_strings(docs).collect():
        gone = _covered(data[row.doc_id], 50, owner, row.doc_id)
        kept = bytes(b for b, g in zip(data[row.doc_id], gone) if not g)
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) == (len(gone), sum(gone), runs, kept)


def test_suffix_order_against_sorting():
    rng = random.Random(2)
    for _ in range(500):
        symbols = [rng.randint(1, rng.choice([1, 2, 9])) for _ in range(rng.randint(0, 40))]
        assert suffix_order(np.array(symbols, dtype=np.int64)).tolist() == sorted(range(len(symbols)), key=lambda k: symbols[k:])


def test_suffixes_that_agree_up_to_a_depth_share_a_rank():
    rng = random.Random(4)
    for depth in (1, 7, 8, 20, 50):
        symbols = [rng.randint(1, 250) for _ in range(60)] * 3 + [rng.randint(1, 250)]
        order, ranks = suffix_ranks(np.array(symbols, dtype=np.int64), depth)
        starts = [symbols[k : k + depth] for k in range(len(symbols))]
        place = {tuple(start): rank for rank, start in enumerate(sorted(map(list, set(map(tuple, starts)))), 1)}
        assert ranks.tolist() == [place[tuple(start)] for start in starts]
        assert [starts[k] for k in order] == sorted(starts)


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_against_brute_force(docs, width):
    sets = []
    for text in _texts():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    for row in near_duplicates.link_near_duplicates(docs, width).collect():
        assert tuple(row) == (row.doc_id, len(sets[row.doc_id]), group[row.doc_id], group[row.doc_id] == row.doc_id)


def test_components_of_a_long_chain(spark):
    links = [(k, k + 1) for k in range(60)] + [(100, 101), (101, 100), (7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(61)} | {100: 100, 101: 100}


def test_quality_rules_against_brute_force(docs):
    for row in quality_rules.apply_rules(docs).collect():
        text = _texts()[row.doc_id] or ""
        words = WORD.findall(text)
        windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        repeated = {k + i for k in range(len(words) - 4) for i in range(5) if windows[tuple(words[k : k + 5])] > 1}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (row.base_failed and row.kept)


def test_recurring_lines_go_but_for_the_first(spark):
    lines = [f"Page {k} of the big printed annual report" for k in range(12)]
    rows = [(k, f"{line}\nown text number {'abcdefghijkl'[k]} stands right here alone", 1) for k, line in enumerate(lines)]
    got = line_templates.drop_recurring_lines(spark.createDataFrame([*rows, (50, None, 1), (None, lines[0], 1)], "doc_id long, text string, n_lines int"))
    texts = {r.doc_id: (r.text, r.n_dropped) for r in got.collect()}
    assert texts[0] == (rows[0][1], 0) and texts[50] == (None, 0) and texts[None] == (lines[0], 0)
    assert all(texts[k][0].startswith("own text") or texts[k][1] == 2 for k in range(1, 12))


@pytest.mark.parametrize("blocks", [1, 3])
def test_rows_of_numbers_stay_however_documents_fall_into_blocks(spark, blocks):
    rows = [(k, f"{k} {k + 7} {k * 3} {k + 50} {k * k}\nsee the notes below table {k}") for k in range(30)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, blocks), "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs).collect()}
    assert got == {k: text if k == 0 else text.split("\n")[0] for k, text in rows}


def test_short_lines_go_if_a_share_of_documents_has_them(spark):
    """Of 2000 documents, one word needs 20, two words need 10; numbers and lone marks stay."""
    lines = {"Menu": 25, "Perhaps": 15, "All  rights\treserved.": 12, "Read more": 9, "}": 500, "12 15": 500, "© 2020 Example Ltd.": 30}
    rows = [(k, "\n".join([f"own{k}", *(line for line, n in lines.items() if k < n)])) for k in range(2000)]
    docs = spark.createDataFrame([*rows, (None, "Menu"), rows[1]], "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.text, r.n_dropped) for r in line_templates.drop_recurring_lines(docs).collect()}
    assert got[0] == (rows[0][1], 0) and got[None] == ("Menu", 0)
    assert got[1] == ("own1\nPerhaps\nRead more\n}\n12 15", 3)
    assert got[28] == ("own28\n}\n12 15", 1) and got[600] == ("own600", 0)


def test_passages_are_found_with_edits_and_not_without_cause(spark, docs):
    rng = random.Random(1)
    passage = " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(30))
    edited = "Before it. " + passage.replace(" ", "\n", 3).upper()[:100] + "zz" + passage[101:150] + passage[152:] + " after"
    benchmark = spark.createDataFrame([(7, passage), (8, passage), (9, None), (None, passage), (10, "short")], "item_id long, text string")
    rows = spark.createDataFrame([(1, edited, 0), (2, passage[:90], 0), (3, None, 0), (4, "short", 0)], "doc_id long, text string, item_ids int")
    found = {r.doc_id: r.item_ids for r in decontamination.find_passages(rows, benchmark).collect()}
    assert found == {1: [7, 8], 2: [7, 8], 3: [], 4: [10]}  # half a passage counts, and so does a short one
    assert {tuple(r.item_ids) for r in decontamination.find_passages(docs, benchmark.limit(0)).collect()} == {()}


def test_pieces_equal_the_library(spark, docs):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(3)
    odd = ["".join(rng.choice("aabcdeth  \n▁éñ中x01.\x00😀<s>") for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    rows = spark.createDataFrame(list(enumerate([*_texts(), *odd])), "doc_id long, text string")
    coded = sentence_pieces.decode_ids(sentence_pieces.encode_texts(rows, path), path)
    for row in coded.collect():
        ids = library.encode(row.text or "", add_eos=True) if row.text else [library.eos_id()]
        assert (row.ids, row.decoded) == (ids, library.decode(ids))


def test_archives_round_trip(spark):
    pages = [(k, None if k == 3 else f"http://h/{k}", html) for k, html in enumerate(["a", "b", "a", None, "", "é" * 70_000, *map(str, range(300))])]
    archives = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), new_run_dir(spark, "archives"))
    read = {r.page_id: r for r in warc.read_archives(archives).collect()}
    assert len(read) == len(pages) and read[0].refers_to == 2 and read[3].refers_to == 4 and read[3].url is None
    for page_id, url, html in pages:
        row = read[page_id]
        data = (html or "").encode()
        assert (row.url, row.payload_bytes, row.payload_digest) == (url, len(data), warc.payload_digest(data))
        assert row.payload is None if row.refers_to is not None else bytes(row.payload) == data
    empty = warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), new_run_dir(spark, "archives"))
    assert warc.read_archives(empty).count() == 0


def test_tool_messages_are_linked_ordered_and_checked(spark):
    schemas = spark.createDataFrame(
        [("f", [("x", "integer", True), ("y", "array", False)])], "name string, parameters array<struct<name: string, type: string, required: boolean>>"
    )
    messages = [
        (1, 0, 0, "call", "a", "f", '{"y":[2,1],"x":1}', "b"),
        (1, 1, 0, "call", "b", "f", '{"x":"1"}', "c"),
        (1, 2, 0, "call", "c", "f", '{"x":2,"z":1}', None),
        (1, 0, 1, "result", "b", None, "not json", None),
        (1, 5, 0, "result", "nobody", None, "1", None),
        (1, 6, 0, "call", "p", "f", '{"x":3}', "q"),
        (1, 7, 0, "call", "q", "f", "[1]", "p"),
        (1, 8, 0, "call", "a", "f", '{"x":1}', None),
        (None, 0, 0, "call", None, "f", None, None),
    ]
    rows = spark.createDataFrame([*messages, messages[0]], "conv_id long, turn int, slot int, kind string, call_id string, name string, payload string, after string")
    got = [(r.call_id, r.kind, r.status, r.valid) for r in tool_calls.link_tool_calls(rows, schemas).where("conv_id = 1").orderBy("place").collect()]
    assert got == [
        ("c", "call", "open", False), ("b", "call", "linked", False), ("b", "result", "linked", False), ("a", "call", "open", True),
        ("nobody", "result", "orphan", True), ("p", "call", "circular", True), ("q", "call", "circular", False), ("a", "call", "repeated", True),
    ]
    line = tool_calls.link_tool_calls(rows, schemas).where("call_id = 'a' AND turn = 0").first().line
    assert line == '{"arguments":{"x":1,"y":[2,1]},"id":"a","name":"f","type":"call"}'


def test_language_model_sums_to_one_and_prefers_its_own_text(spark, docs):
    good = spark.createDataFrame([(k, f"the cat sat on the mat and {w} ran home. " * 5, "en") for k, w in enumerate(["he", "she", "it", "one"])], "doc_id long, text string, lang string")
    model, _, _ = language_model.fit(good, good.select("doc_id"))
    sums = np.exp2(model.astype(np.float64)).reshape(-1, language_model.CLASSES).sum(axis=1)
    assert np.allclose(sums, 1, atol=1e-4)
    junk = spark.createDataFrame([(10, "%%$ XQ ||| ZZ## 99", "en"), (11, None, "en"), (12, good.first().text, None)], "doc_id long, text string, lang string")
    rated = {r.doc_id: r.kept for r in language_model.classify(good.union(junk), good).collect()}
    assert rated == {0: True, 1: True, 2: True, 3: True, 10: False, 11: False, 12: True}


def test_pairs_of_words_follow_the_other_half_of_the_trusted_text(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["sun", "sea", "salt", "sail", f"w{rng.randint(0, 40)}"]) for _ in range(30)) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'en' AS lang")
    letters, known, upper = language_model.fit(docs, docs.select("doc_id"))
    found = {r.doc_id: r.perplexity for r in language_model.score(docs, letters, known, upper).collect()}

    def discounts(kinds):
        share = kinds[1] / (kinds[1] + 2 * kinds[2])
        estimated = [k - (k + 1) * share * kinds[k + 1] / kinds[k] if kinds[1] and kinds[2] and kinds[3] else (0.5, 0.75, 0.9)[k - 1] for k in (1, 2, 3)]
        return [0, *(min(max(d, 0.05), k) for k, d in enumerate(estimated, 1))]

    half = language_model.half_of(np.arange(len(texts)))
    pairs = [Counter(p for k, t in enumerate(texts) if half[k] != h for p in zip(["", *t.split()], t.split())) for h in (0, 1)]
    contexts = [Counter(after for k, t in enumerate(texts) if half[k] != h for _, after in set(zip(["", *t.split()], t.split()))) for h in (0, 1)]
    of_pairs = discounts(Counter(n for c in pairs for n in c.values()))
    of_words = discounts(Counter(n for c in contexts for n in c.values()))
    classes = lambda word: [0, 0, 0, *(int(language_model._CLASS[b]) for b in word.encode()), 1]
    for k, text in enumerate(texts):
        own, alone = pairs[half[k]], contexts[half[k]]
        kinds = sum(alone.values())
        bits = 0.0
        for before, word in zip(["", *text.split()], text.split()):
            symbols = classes(word)
            spelled = sum(letters[((a * 48 + b) * 48 + c) * 48 + d] for a, b, c, d in zip(symbols, symbols[1:], symbols[2:], symbols[3:]))
            chance = (alone[word] - of_words[min(alone[word], 3)] + sum(of_words[min(n, 3)] for n in alone.values()) * 2.0**spelled) / kinds
            after = [n for (first, _), n in own.items() if first == before]
            if after:
                times = own[before, word]
                chance = (times - of_pairs[min(times, 3)] + sum(of_pairs[min(n, 3)] for n in after) * chance) / sum(after)
            bits += np.log2(chance)
        assert found[k] == pytest.approx(2 ** (-bits / (len(text) + 1)), rel=1e-4)


def test_every_pair_of_the_trusted_text_is_counted(spark):
    texts = [" ".join(f"w{k * n % 97}" for n in range(50 + k)) for k in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    _, known, _ = language_model.fit(docs, docs.select("doc_id"))
    shards = known.where(f"kind = {language_model.PAIRS}").collect()
    assert sum(int(language_model._unpack(row.data, 2)[1].sum()) for row in shards) == sum(len(text.split()) for text in texts)


def test_judging_texts_leaves_no_shuffle_files_of_their_size(spark):
    rng = random.Random(8)
    texts = [" ".join(f"{rng.getrandbits(40):x}" for _ in range(2000)) for _ in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'en' AS lang")

    def shuffled() -> int:
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return sum(file.length() for file in map(files.apply, range(files.size())) if file.getName().startswith("shuffle_"))

    before = shuffled()
    assert language_model.classify(docs, docs.where("doc_id < 50")).count() == len(texts)
    assert shuffled() - before < sum(map(len, texts)) / 4


@pytest.mark.parametrize("largest", [1, 50, 1 << 40, 1 << 62])
def test_distinct_keys_of_any_size(largest):
    keys = np.random.default_rng(2).integers(0, largest, 5000)
    for few in (keys, keys[:1], keys[:0], np.r_[keys, keys]):
        expected = np.unique(few, return_inverse=True, return_counts=True)
        assert all(map(np.array_equal, language_model._distinct(few), expected))
        assert np.array_equal(language_model._order(few), np.argsort(few, kind="stable"))


@pytest.mark.parametrize("sent", [0, 10])
def test_trusted_texts_are_found_however_many_there_are(spark, docs, monkeypatch, sent):
    monkeypatch.setattr(language_model, "SENT_IDS", sent)
    ids = spark.createDataFrame([(1,), (4,), (7,), (99,)], "doc_id long")
    found = language_model._texts_of(docs, ids).select("doc_id", "text").collect()
    assert sorted(map(tuple, found), key=str) == [(k, _texts()[k]) for k in (1, 1, 4, 7)]


def test_word_order_and_repetition_count(spark):
    rng = random.Random(5)
    sentences = ["the old cat sleeps on a warm mat", "rain falls over the quiet town at night", "she reads long letters from her brother", "we walk along the river every morning"]
    texts = [". ".join(rng.choices(sentences, k=12)) for _ in range(60)]
    shuffled = [" ".join(rng.sample(t.split(), len(t.split()))) for t in texts[:20]]
    rows = [*enumerate(texts), *enumerate(shuffled, 100), (200, "the " * 90), (201, None), (None, texts[0]), (0, texts[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'en' AS lang", "1 AS shard")
    rated = {r.doc_id: r.kept for r in language_model.classify(docs, docs.where("doc_id < 60")).collect()}
    assert sum(rated[k] for k in range(60)) >= 59
    assert not any(rated[k] for k in [*range(100, 120), 200, 201])


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    for result in (
        repeated_passages.remove_repeated_passages(none),
        repeated_strings.remove_repeated_strings(none),
        line_templates.drop_recurring_lines(none),
        near_duplicates.link_near_duplicates(none),
        quality_rules.apply_rules(none),
        language_model.classify(none, none),
    ):
        assert result.count() == 0
