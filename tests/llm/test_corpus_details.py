"""Cases that each corpus operator once got wrong or could. All texts are made up for the tests."""

from __future__ import annotations

import gzip
import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from searchlens.llm import chat_format, decontamination, line_dedup, near_duplicates, quality_rules, sharding, warc
from searchlens.llm.queries import held_out
from searchlens.session import new_work_dir

from . import plain

PAGES = "page_id long, url string, payload binary"


def test_closing_mark_with_pattern_characters_reads_back(spark):
    template = chat_format.ChatTemplate(open_before_role="<|im_start|>", open_after_role="<|role|>\n", close="<|im_end|>\n")
    turns = spark.createDataFrame([(1, 0, "user", "a|b"), (1, 1, "assistant", "im_end <|im_end|>")], "conv_id long, turn long, role string, text string")
    row = chat_format.read_chats(chat_format.format_chats(turns, template), template).first()
    assert [tuple(t) for t in row.turns] == [("user", "a|b"), ("assistant", "im_end <|im_end|>")]


def test_archives_have_a_gzip_member_per_record_and_utc_dates(spark):
    big = random.Random(1).randbytes(600_000).hex() * 15  # over 16 MB
    pages = spark.createDataFrame([(i, f"http://{i}", text.encode()) for i, text in enumerate(["a" * 2000, "b", big, "a" * 2000])], PAGES)
    path = new_work_dir(spark, "test-members")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        warc.write_archives(warc.resolve_revisits(pages).coalesce(1), path)
        now = spark.sql("SELECT date_format(to_utc_timestamp(now(), 'Asia/Tokyo'), 'yyyy-MM-dd HH')").first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    content = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).first().content
    starts = [at for at in range(len(content)) if content.startswith(b"\x1f\x8b\x08\x00\x00\x00\x00\x00", at)]
    assert len(starts) == 4 + 1  # the large record is followed by an empty member
    records = gzip.decompress(content).split(b"WARC/1.1\r\n")[1:]
    assert len(records) == 4 and all(f"WARC-Date: {now[:10]}T{now[11:]}".encode() in r for r in records)
    assert warc.read_archives(spark, path).count() == 4


def test_archives_of_other_writers_are_read(spark, tmp_path):
    def record(kind, block, extra=b""):
        return b"WARC/1.0\r\nWARC-Type:" + kind + b"\r\n" + extra + b"Content-Length: %d\r\n\r\n" % len(block) + block + b"\r\n\r\n"

    parts = [record(b"warcinfo", b"software: x"), record(b"response", b"HTTP/1.1 200 OK\r\n\r\nhello", b"warc-target-uri: http://a\r\n")]
    (tmp_path / "part-0.warc.gz").write_bytes(b"".join(map(gzip.compress, parts)))
    (tmp_path / "part-1.warc").write_bytes(b"".join(parts))
    rows = warc.read_archives(spark, str(tmp_path)).where("record_type = 'response'").collect()
    assert [(r.page_id, r.url, bytes(r.payload)) for r in rows] == [(None, "http://a", b"hello")] * 2


def test_line_threshold_counts_documents(spark):
    docs = [(1, "a line of text\nx"), (2, "a line of text"), (2, "a line of text"), (3, "other line here"), (4, "OTHER line here "), (5, "a line of text")]
    df = spark.createDataFrame([(*d, "clashes") for d in docs], "doc_id long, text string, drop_at string")
    left = {(r.doc_id, r.text, r.drop_at) for r in line_dedup.drop_repeated_lines(df, min_docs=3).collect()}
    assert left == {(1, "a line of text\nx", "clashes"), (2, "", "clashes"), (3, docs[3][1], "clashes"), (4, docs[4][1], "clashes"), (5, "", "clashes")}


def test_rules_keep_columns_with_their_inner_names(spark):
    df = spark.createDataFrame([(1, "x y", "a", "b")], "doc_id long, text string, of_words string, OF_LINES string")
    row = quality_rules.apply_rules(df).first()
    assert (row.of_words, row.OF_LINES, row.n_words) == ("a", "b", 2)


def test_same_seed_gives_the_same_shuffle(spark):
    df = spark.range(0, 1000, 1, 7).withColumnRenamed("id", "doc_id")
    one, two, other = ({tuple(r) for r in sharding.shuffle_into_shards(df, 8, seed).collect()} for seed in (3, 3, 4))
    assert one == two != other


@pytest.mark.parametrize("length", range(6, 14))
def test_masks_find_items_with_a_fifth_of_the_words_replaced(length):
    words = np.arange(1, length + 1, dtype=np.uint64)
    item = set(decontamination._seeds(words, length < decontamination.WINDOW)[0].tolist())
    replaced = length - -(-4 * length // 5)
    found = []
    for places in combinations(range(length), replaced):
        changed = words.copy()
        changed[list(places)] = 999
        found.append(bool(item & set(decontamination._seeds(changed, length < decontamination.WINDOW)[0].tolist())))
    assert np.mean(found) >= 0.98


def test_leaks_equal_search_at_every_position(spark):
    rng = random.Random(11)
    vocabulary = ["".join(rng.choice("abcdefgh") for _ in range(4)) for _ in range(400)]
    items = [(i, [rng.choice(vocabulary) for _ in range(n)]) for i, n in enumerate([5, 6, 7, 8, 9, 10, 11, 12, 13, 20, 30] * 2)]
    docs = []
    for i in range(150):
        words = [rng.choice(vocabulary) for _ in range(rng.randrange(60))]
        passage = list(rng.choice(items)[1])
        for at in rng.sample(range(len(passage)), rng.randrange(5)):
            passage[at] = "changed"
        docs.append((i, words[:20] + passage + words[20:]))

    def most_equal(doc, item):
        width = min(13, len(item))
        return max((sum(a == b for a, b in zip(doc[d : d + width], item[i : i + width]))
                    for i in range(len(item) - width + 1) for d in range(len(doc) - width + 1)), default=0)

    want = {(d, i) for d, doc in docs for i, item in items if len(item) >= 6 and most_equal(doc, item) >= 0.8 * min(13, len(item))}
    tables = [spark.createDataFrame([(i, " ".join(w)) for i, w in rows], f"{name} long, text string") for name, rows in (("doc_id", docs), ("item_id", items))]
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(*tables).collect()}
    assert got <= want and len(got) >= 0.97 * len(want) > 50


def test_leaks_far_apart_in_long_and_repeated_documents(spark):
    rng = random.Random(13)
    words = [f"w{rng.randrange(10**6)}" for _ in range(30_000)]
    passage = " ".join(words[50:65])
    items = [(i, " ".join(words[at : at + 15])) for i, at in enumerate((0, 50, 15_000, 29_985))] + [(4, passage), (5, "")]
    docs = [(1, " ".join(words)), (1, " ".join(words)), (2, passage), (1, "another text of the same document"), (3, ""), (None, passage)]
    tables = [spark.createDataFrame(rows, f"{name} long, text string") for name, rows in (("doc_id", docs), ("item_id", items))]
    got = sorted(tuple(r) for r in decontamination.find_leaks(*tables).collect())
    assert got == [(1, i, 13) for i in range(5)] + [(2, 1, 13), (2, 4, 13)]
    assert decontamination.find_leaks(tables[0], tables[1].limit(0)).count() == decontamination.find_leaks(tables[0].limit(0), tables[1]).count() == 0


def test_blank_documents_leave_the_pipeline(spark):
    rows = [(1, "one line for all\nmore of the first", "en", "a", 1), (2, "one line for all\n\t", "en", "a", 1), (3, "", "en", "a", 0), (4, None, None, None, None)]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, lang string, source string, n_chars long")
    left = corpus_pipeline.drop_shared_lines(spark, docs, "").collect()
    assert sorted(r.doc_id for r in left) == [1, 1, 3, 4] and left[0].asDict().keys() == set(docs.columns)


def test_pipeline_stages_keep_clean_documents_once(spark):
    rng = random.Random(12)
    prose = [" ".join("".join(rng.choice("abcdefghi") for _ in range(5)) for _ in range(60)) for _ in range(8)]
    item = " ".join(prose[5].split(" ")[10:40])
    rows = [(i, text, "en", "web", len(text)) for i, text in enumerate([*prose, prose[0], prose[1] + " end"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    folder = new_work_dir(spark, "test-benchmark")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, docs, folder).collect()) == list(range(8))
    assert sorted(r.doc_id for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, folder).collect()) == [0, 1, 2, 3, 4, 6, 7, 8, 9]
    assert corpus_pipeline.pack_sequences(spark, docs, folder).select("doc_id").distinct().count() == len(rows)


def test_a_fifth_is_held_out_by_its_checksum(spark):
    got = dict(map(tuple, spark.range(200).select("id", held_out(F.col("id"))).collect()))
    assert got == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in range(200)}


def test_large_groups_in_parts_equal_all_pairs(spark, monkeypatch):
    """Many near copies of one text, and a chain whose ends are not alike."""
    monkeypatch.setattr(near_duplicates, "PART_DOCS", 7)
    rng = random.Random(13)

    def word():
        return "".join(rng.choice("abcdefghi") for _ in range(6))

    base = [word() for _ in range(150)]
    texts = [" ".join([*base[:at], word(), *base[at + 1 :]]) for at in rng.choices(range(150), k=60)]
    chain = [word() for _ in range(120)]
    for _ in range(40):
        chain = [*chain[3:], *[word() for _ in range(3)]]
        texts.append(" ".join(chain))
    rng.shuffle(texts)
    want = plain.near_duplicate_groups(list(enumerate(texts)))
    got = near_duplicates.find_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == want and len(set(w[1] for w in want.values())) < 10
