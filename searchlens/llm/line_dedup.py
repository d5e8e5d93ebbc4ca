"""Removal of lines that repeat across documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import WHITE_SPACE, lower_ascii, saved, without


def _line_keys(lines: Column, min_chars: int) -> Column:
    """Per line a 128-bit hash of its normalised form; NULL for lines too short to count."""

    def key(line: Column) -> Column:
        norm = lower_ascii(F.btrim(line, F.lit(WHITE_SPACE)))
        long_enough = F.length(norm) >= min_chars
        return F.when(long_enough, F.struct(F.xxhash64(norm).alias("a"), F.xxhash64(F.lit(1), norm).alias("b")))

    return F.transform(lines, key)


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, min_docs: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep a line that at least ``min_docs`` documents share only in the one with the smallest id.

    Lines are compared without surrounding ASCII white space and with A-Z in lower
    case; lines shorter than ``min_chars`` code points then always stay. Returns the
    columns of ``docs`` with the shortened text, plus ``n_lines`` (lines before) and
    ``n_dropped``.

    Only line hashes, ids and positions are shuffled. Documents are counted in two steps,
    first per line and document, so a line that a third of all documents hold is spread
    over all tasks.

    * NULL or empty text is one empty line and stays empty text.
    * Rows without an id take no part and come back whole.
    * Repeated rows of one id are one document: they share no line with themselves,
      and each comes back.
    * Input columns called ``n_lines`` or ``n_dropped`` are replaced.
    """
    docs = without(docs, "n_lines", "n_dropped").withColumn(text_col, F.coalesce(F.col(text_col), F.lit("")))
    keys = docs.select(
        F.col(id_col).alias("id"),
        F.xxhash64(F.col(text_col)).alias("text_hash"),
        F.posexplode(_line_keys(F.split(F.col(text_col), "\n"), min_chars)).alias("pos", "line"),
    ).where("line IS NOT NULL AND id IS NOT NULL").select("id", "text_hash", "pos", "line.a", "line.b")
    key = saved(keys, "line-keys")
    repeated = (
        key.groupBy("a", "b")
        .agg(F.min("id").alias("first_id"), F.count_distinct("id").alias("n_docs"))
        .where(F.col("n_docs") >= max(min_docs, 2))
        .drop("n_docs")
    )
    # Joined from a table of its own, a common line's positions can be split over tasks.
    drops = (
        key.join(saved(repeated, "repeated-lines"), ["a", "b"])
        .where("id > first_id")
        .groupBy("id", "text_hash")
        .agg(F.collect_set("pos").alias("drop_at"))
    )
    same_row = (docs[id_col] == drops["id"]) & (F.xxhash64(docs[text_col]) == drops["text_hash"])
    joined = docs.join(drops, same_row, "left")
    lines = F.split(docs[text_col], "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), drops["drop_at"])
    # The outer transform binds the split lines once, instead of once per kept line.
    shortened = F.transform(F.array(lines), lambda all_: F.array_join(F.transform(kept, lambda i: F.get(all_, i)), "\n"))[0]
    return joined.select(
        *[
            F.when(drops["drop_at"].isNull(), docs[text_col]).otherwise(shortened).alias(text_col)
            if c == text_col
            else docs[c]
            for c in docs.columns
        ],
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size(drops["drop_at"]), F.lit(0)).cast("long").alias("n_dropped"),
    )
