"""Finding benchmark passages in training texts, also with words replaced."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import saved
from .hashing import BARE_WORDS, run_hashes, word_hashes

# Word positions that a seed reads; the others may differ. Three masks of weight 6 find a
# passage of 13 words with any single word replaced, and most with two or three.
MASKS = (
    (0, 1, 2, 3, 4, 5),
    (0, 1, 3, 6, 7, 9),
    (0, 2, 3, 5, 8, 9),
)
# Further masks for items shorter than a window. With them, every such item of six words or
# more is found with a fifth of its words replaced, wherever they stand.
SHORT_MASKS = (
    (0, 1, 2, 3),
    (0, 1, 2, 4),
    (0, 1, 3, 4),
)
# A seed sets two bits of the filter, each named by this many bits of its hash.
FILTER_BITS = 26
WINDOW = 13
# Words kept on both sides of a seed, so that every window around it can be verified.
REACH = 2 * WINDOW
# Shorter items say too little to tell a leak from chance.
LEAST_WORDS = 6
PASSAGE = {"start": pa.int64(), "words": pa.list_(pa.int64()), "seeds": pa.list_(pa.int64()), "at": pa.list_(pa.int64())}


def _seeds(words: np.ndarray, short: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all masks at all positions where they fit, and those positions."""
    masks = MASKS + SHORT_MASKS if short else MASKS
    found = [run_hashes(words, mask) + np.uint64(k) for k, mask in enumerate(masks)]
    return np.concatenate(found), np.concatenate([np.arange(len(f)) for f in found])


def _seed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for item, text in zip(batch["item"].to_pylist(), batch["text"].to_pylist()):
            words = word_hashes(text, BARE_WORDS)
            short = LEAST_WORDS <= len(words) < WINDOW
            seeds, at = _seeds(words if len(words) >= LEAST_WORDS else words[:0], short)
            item_ids = pa.array([item] * len(seeds), batch.schema.field("item").type)
            columns = [item_ids, pa.array(seeds.view(np.int64)), pa.array(at), pa.array([short] * len(seeds), pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, ["item", "seed", "item_at", "short"])


def _seed_filter(seeds: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the bits of all benchmark seeds, put together by Spark."""
    parts = F.explode(F.array("seed", F.shiftrightunsigned("seed", FILTER_BITS))).alias("seed")
    low = F.col("seed").bitwiseAND((1 << FILTER_BITS) - 1)
    words = (
        seeds.select(parts)
        .select(F.shiftright(low, 6).cast("int").alias("word"), F.expr("shiftleft(1L, int(seed & 63))").alias("bit"))
        .groupBy("word")
        .agg(F.bit_or("bit").alias("bits"))
        .toPandas()
    )
    table = np.zeros(1 << FILTER_BITS - 6, np.int64)
    table[words["word"]] = words["bits"]
    return table.view(np.uint64)


def _in_filter(table: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Positions of the seeds that have both their bits in the bitmap."""
    found = np.arange(len(seeds))
    for shift in (0, FILTER_BITS):
        low = (seeds[found] >> np.uint64(shift)) & np.uint64((1 << FILTER_BITS) - 1)
        found = found[(table[(low >> np.uint64(6)).astype(np.int64)] >> (low & np.uint64(63))) & np.uint64(1) > 0]
    return found


def _passages(words: np.ndarray, seeds: np.ndarray, at: np.ndarray) -> Iterator[dict]:
    """The stretches of a text around its seeds, each with the seeds in it."""
    order = np.argsort(at, kind="stable")
    seeds, at = seeds[order], at[order]
    for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(at) > 2 * REACH) + 1):
        if len(part):
            start = max(0, int(at[part[0]]) - REACH)
            end = int(at[part[-1]]) + WINDOW + REACH
            yield {"start": start, "words": words[start:end].view(np.int64), "seeds": seeds[part].view(np.int64), "at": at[part]}


def best_overlap(doc: np.ndarray, item: np.ndarray, shift: int, window: int) -> int:
    """Most equal words in any ``window`` of the item laid over the document at ``shift``."""
    first, last = max(0, -shift), min(len(item), len(doc) - shift)
    equal = np.cumsum(np.concatenate([[0], doc[first + shift : last + shift] == item[first:last]]))
    width = min(window, len(equal) - 1)
    return int((equal[width:] - equal[: len(equal) - width]).max()) if width > 0 else 0


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.8, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents that hold a passage of a benchmark item: id column, item column, ``equal_words``.

    A leak is a window of 13 words of the item (all words of a shorter one), of which at
    least ``min_share`` stand in the document at the same distances. Words are compared
    without case (A-Z) and surrounding punctuation. ``equal_words`` is the largest number
    found in a window.

    1. Spaced seeds of the items are hashed. A bitmap of fixed size (8 MB) of these hashes
       goes to the tasks; it lets all true hits and few others pass. Of the documents, only
       the passages around hits are kept, as word hashes.
    2. Hits join the items' seeds on the full hash, which gives pairs of passage and item
       with the shifts between them.
    3. Each such pair is verified on the words of both, in a row of its own.

    Items of fewer than six words are too short to tell a leak from chance and match
    nothing, like texts without words, NULL texts and NULL ids. Repeated rows of a
    document or item give one row. If the ids of two rows agree but the texts differ, a
    leak of either counts. An empty benchmark gives an empty result.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("item IS NOT NULL").distinct()
    kind = items.schema["item"].dataType.simpleString()
    seeds = saved(items.mapInArrow(_seed_rows, f"item {kind}, seed long, item_at long, short boolean"), "benchmark-seeds")
    # Documents need the further masks only if there are short items.
    any_short = bool(seeds.where("short").head(1))
    bitmap = docs.sparkSession.sparkContext.broadcast(_seed_filter(seeds))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    id_kind = texts.schema["id"].dataType.simpleString()

    def find_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch["text"].to_pylist()):
                words = word_hashes(text, BARE_WORDS)
                seeds, at = _seeds(words, any_short)
                hits = _in_filter(bitmap.value, seeds)
                for passage in _passages(words, seeds[hits], at[hits]):
                    rows.append(row)
                    found.append(passage)
            columns = [pa.array([p[name] for p in found], type_) for name, type_ in PASSAGE.items()]
            yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(rows, pa.int64())), *columns], ["id", *PASSAGE])

    schema = f"id {id_kind}, start long, words array<long>, seeds array<long>, at array<long>"
    # A document's rows may repeat or differ, so passages carry a name of their own.
    name = F.xxhash64("id", "start", "words").alias("passage")
    passages = saved(texts.mapInArrow(find_passages, schema).select("*", name), "passages-with-hits")
    pairs = (
        passages.select("passage", F.inline(F.arrays_zip("seeds", "at")).alias("seed", "at"))
        .join(seeds, "seed")
        .groupBy("passage", "item")
        .agg(F.collect_set(F.col("at") - F.col("item_at")).alias("shifts"))
    )
    pairs = saved(pairs, "passages-and-items").join(items.withColumnRenamed("text", "item_text"), "item")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, equal_words = [], []
            columns = (batch[c] for c in ("start", "words", "item_text", "shifts"))
            for row, (start, words, item_text, shifts) in enumerate(zip(*columns)):
                item, doc = word_hashes(item_text.as_py(), BARE_WORDS), words.values.to_numpy().view(np.uint64)
                best = max(best_overlap(doc, item, shift - start.as_py(), WINDOW) for shift in shifts.as_py())
                if best >= min_share * min(WINDOW, len(item)):
                    rows.append(row)
                    equal_words.append(best)
            kept = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(kept), batch["item"].take(kept), pa.array(equal_words, pa.int64())], ["id", "item", "equal_words"]
            )

    return (
        passages.select("passage", "id", "start", "words")
        .join(pairs, "passage")
        .select("id", "start", "words", "item", "item_text", "shifts")
        .mapInArrow(verify, f"id {id_kind}, item {kind}, equal_words long")
        .groupBy(F.col("id").alias(id_col), F.col("item").alias(item_col))
        .agg(F.max("equal_words").alias("equal_words"))
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents without any leak (see ``find_leaks``), with all their columns."""
    leaks = find_leaks(docs, benchmark, id_col=id_col, **options).select(id_col).distinct()
    return docs.join(leaks, id_col, "left_anti")
