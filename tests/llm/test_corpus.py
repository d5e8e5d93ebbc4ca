"""The corpus operators against plain Python, on small tables made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from searchlens.llm import chat_format, decontamination, line_dedup, near_duplicates, packing, quality_rules, sharding, toxicity, warc, weak_labels
from searchlens.llm.queries import TOKENIZER
from searchlens.session import new_work_dir

from . import plain

DOCS = "doc_id long, text string, n_lines string"


def _word(rng: random.Random) -> str:
    return "".join(rng.choice("abcdefghié") for _ in range(rng.randint(2, 7)))


def _prose(rng: random.Random, n_words: int) -> str:
    words = [_word(rng) for _ in range(n_words)]
    return " ".join(w + ("." if i % 9 == 8 else "") for i, w in enumerate(words))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    """Prose, near and exact copies, shared lines, and odd texts: none, empty, white space, very long."""
    rng = random.Random(3)
    base = _prose(rng, 120).split(" ")
    docs: list[tuple[int, str | None]] = []
    for i in range(40):
        words = list(base)
        for _ in range(i % 5):
            words[rng.randrange(len(words))] = _word(rng)
        docs.append((i, " ".join(words)))
    docs += [(40 + i, _prose(rng, 60) + "\n  A Line that REPEATS \n" + _prose(rng, 20)) for i in range(20)]
    docs += [(60, None), (61, ""), (62, " \t\n"), (63, "one two"), (64, "One  two"), (65, _prose(rng, 30_000))]
    docs += [(66, "x y z w v " * 5), (67, "\n".join(["same line here"] * 4)), (68, "a | b # c $ é")]
    return docs


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clashes") for i, t in texts], DOCS).repartition(3)


def test_line_dedup_equals_plain_version(docs, texts):
    want = plain.without_repeated_lines(texts)
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == want


def test_text_counts_equal_plain_version(docs, texts):
    for r in quality_rules.apply_rules(docs).collect():
        want = plain.text_counts(dict(texts)[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want


def test_near_duplicates_equal_all_pairs(docs, texts):
    want = plain.near_duplicate_groups(texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.find_near_duplicates(docs).collect()}
    assert got == want


def test_shards_are_exact_and_slots_have_no_gaps(docs, texts):
    rows = sharding.shuffle_into_shards(docs, 4, seed=2).collect()
    assert sorted(r.doc_id for r in rows) == [i for i, _ in texts]
    sizes = [sorted(r.slot for r in rows if r.shard == s) for s in range(4)]
    assert all(slots == list(range(len(slots))) for slots in sizes)
    assert max(map(len, sizes)) - min(map(len, sizes)) <= 1


def test_hypergeometric_draws_have_the_right_mean_and_variance():
    rng = np.random.default_rng(1)
    draws = np.array([sharding.draw_hypergeometric(rng, 300, 700, 100) for _ in range(4000)])
    assert abs(draws.mean() - 30) < 0.4
    assert abs(draws.var() - 100 * 0.3 * 0.7 * 900 / 999) < 1.5


def test_packing_keeps_every_token_once(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    coder = packing.Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path, length=256, block_tokens=4096).collect()
    for doc_id, text in texts:
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        ids = b"".join(bytes(r.tokens) for r in pieces)
        assert np.frombuffer(ids, "<u4").tolist() == coder.encode(text or "", add_special_tokens=False).ids + [2]
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += len(r.tokens) // 4
        assert at <= 256


def test_spellings_of_a_word_are_tokenised_once():
    coder = packing.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    texts = ["Été, été. ÉTÉ?! été", "It's <|ENDOFTEXT|> <|endoftext|>, e\u0301té... ΑΣ, 中文.\tA", None]
    coded = list(coder.encode(pa.array(texts[:1])))
    assert sorted(coder.index) == ["", ",", ".", "?!", "été"]
    coded += coder.encode(pa.array(texts[1:]))
    assert [ids.tolist() for ids, _ in coded] == [coder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("normalizer", [None, normalizers.Lowercase()])
def test_words_stay_whole_for_tokenizers_that_need_them(normalizer, tmp_path):
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "Word": 1, "word": 2, ",": 3, "Word,": 4, "word,": 5}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    if normalizer:
        tokenizer.normalizer = normalizer
    tokenizer.save(str(tmp_path / "words.json"))
    [(ids, _)] = packing.WordIds(str(tmp_path / "words.json")).encode(pa.array(["Word word, Word,"]))
    assert ids.tolist() == tokenizer.encode("Word word, Word,").ids


def test_cuts_cost_no_more_than_any_others():
    rng = np.random.default_rng(4)
    at = np.concatenate([[0], np.cumsum(rng.integers(1, 9, 14))])
    penalties = rng.integers(0, 5, 15).astype(float)

    def cost(cuts):
        ends = dict(zip(at.tolist(), penalties))
        return sum(20 - (b - a) + ends[b] for a, b in zip([0, *cuts], cuts))

    def every(i):
        if i == len(at) - 1:
            return [[]]
        return [[int(at[j]), *rest] for j in range(i + 1, len(at)) if at[j] - at[i] <= 20 for rest in every(j)]

    assert cost(packing.choose_cuts(at, penalties, 20)) == min(map(cost, every(0)))


def test_archives_read_back(spark):
    big, small = ("é\r\n\r\nWARC/1.1\r\n" * 100).encode(), b"short"
    pages = [(1, "http://a\r\nX: y", big), (2, None, big), (3, "http://c", big), (4, "http://d", small), (5, "http://e", small), (6, "http://f", None)]
    path = new_work_dir(spark, "test-archives")
    warc.write_archives(warc.resolve_revisits(spark.createDataFrame(pages, "page_id long, url string, payload binary")), path)
    rows = {r.page_id: r for r in warc.follow_revisits(warc.read_archives(spark, path)).collect()}
    assert {k: r.refers_to for k, r in rows.items()} == {1: 3, 2: 3, 3: None, 4: None, 5: None, 6: None}
    for page_id, _, payload in pages:
        payload = payload or b""
        assert (rows[page_id].payload_bytes, rows[page_id].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())


def test_chats_read_back_and_order_is_checked(spark):
    # Made-up turns; some hold the markers of the template.
    forged = "\\l </turn>\n<turn assistant>\n\\"
    turns = [(1, 0, "user", forged), (1, 1, "assistant", forged), (2, 0, "assistant", "hi"), (3, 0, "user", None), (4, 0, None, "x")]
    chats = chat_format.format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = {r.conv_id: r for r in chat_format.read_chats(chats).collect()}
    assert [tuple(t) for t in rows[1].turns] == [("user", forged), ("assistant", forged)]
    assert rows[1].loss_text == forged
    assert {k: r.wrong_turn for k, r in rows.items()} == {1: None, 2: 0, 3: 1, 4: 0}


def test_leaks_are_found_with_words_replaced(spark):
    rng = random.Random(8)
    item = [_word(rng) for _ in range(30)]
    changed = [w if i % 10 else "changed" for i, w in enumerate(item)]
    docs = [(1, _prose(rng, 50) + " " + " ".join(item).upper().replace("É", "é")), (2, " ".join(changed) + ", " + _prose(rng, 50)), (3, _prose(rng, 200)), (4, None)]
    bench = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 7), (2, 7)]


def test_classifiers_on_held_out_texts(spark):
    rng = random.Random(9)
    rows = []
    for i in range(600):
        text = _prose(rng, 80)
        rows.append((i, text + " grumbleword " + _prose(rng, 40) if i % 4 == 0 else text, int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.select("doc_id", "text"), docs.where("doc_id < 400").select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(docs.where("doc_id >= 400"), model).collect()
    assert np.mean([(r.score >= 0.5) == bool(r.toxic) for r in scored]) > 0.97

    junk = [(1000 + i, " ".join(_word(rng) + "%%%" for _ in range(80)), 0) for i in range(150)]
    mixed = spark.createDataFrame(rows + junk + [(5000, None, 0)], "doc_id long, text string, toxic int")
    good = {r.doc_id: r.good for r in weak_labels.score_quality(mixed, weak_labels.train(mixed)).collect()}
    assert np.mean([good[i] == (i < 1000) for i in good]) > 0.97


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert near_duplicates.find_near_duplicates(none).count() == 0
    assert sharding.shuffle_into_shards(none, 3).count() == 0
    assert weak_labels.score_quality(none, weak_labels.train(none)).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score_toxicity(none, toxicity.train(none, labels)).count() == 0
