"""Rule-based quality filter: a threshold table compiled into one projection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import WHITE_SPACE, free_name, without

_SPACE_RUN = r"[\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"
WINDOW = 5

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that for with as "
    "le la les des et en un une est que "
    "der die das und ein eine zu von mit ist "
    "el los las y una por para con del se"
).split()

# metric, smallest allowed value, largest allowed value (None: no limit), words from
# which the rule holds.
RULES = [
    ("n_words", 10, None, 0),
    ("mean_word_chars", 2, 12, 0),
    ("symbols_per_word", None, 0.1, 0),
    ("repeat_word_ratio", None, 0.2, 0),
    ("stop_word_ratio", 0.01, None, 50),
    ("dup_line_ratio", None, 0.3, 0),
]


def _words(text: Column) -> Column:
    return F.filter(F.split(text, _SPACE_RUN), lambda w: w != "")


def _bound(value: Column, body) -> Column:
    """``body`` of ``value``, with the value computed once however often it is used."""
    return F.transform(F.array(value), body)[0]


def _word_hashes(words: Column) -> Column:
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
    return F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))


def _covered_words(hashes: Column) -> Column:
    """Number of words under windows whose hash occurs at least twice.

    Sorted by hash, equal windows are neighbours; the covered words follow from the
    gaps between the positions of the windows that have a twin.
    """
    ranked = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def twins(s: Column) -> Column:
        has_twin = F.filter(s, lambda x, k: F.get(s, k + 1)["h"].eqNullSafe(x["h"]) | F.get(s, k - 1)["h"].eqNullSafe(x["h"]))
        return F.sort_array(F.transform(has_twin, lambda x: x["i"]))

    def width(at: Column) -> Column:
        gaps = F.transform(at, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - x, F.lit(WINDOW))))
        return F.aggregate(gaps, F.lit(0), lambda a, b: a + b)

    return _bound(ranked, lambda s: _bound(twins(s), width))


def _repeated_words(words: Column) -> Column:
    """Words inside a window of five words that occurs at least twice in the text."""
    repeats = _bound(
        _word_hashes(words),
        lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), _covered_words(h)).otherwise(0),
    )
    return F.when(F.size(words) < WINDOW, 0).otherwise(repeats)


def _word_counts(words: Column) -> Column:
    stop = F.array(*[F.lit(w) for w in sorted(set(STOP_WORDS))])
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        _repeated_words(words).cast("long").alias("n_repeat_words"),
        F.size(F.filter(words, lambda w: F.array_contains(stop, F.lower(w)))).cast("long").alias("n_stop_words"),
    )


def measure_text(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts that the rules read, without shuffling or Python code.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (lines
    with a word), ``n_dup_lines`` (those equal to an earlier line), ``n_repeat_words`` and
    ``n_stop_words``. Words are runs of anything but ASCII white space. NULL text counts as
    empty: all counts are 0. Input columns of these names are replaced.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words"]
    docs = without(docs, *names)
    text = F.coalesce(F.col(text_col), F.lit(""))
    full_lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    lines = _bound(
        full_lines,
        lambda ls: F.struct(F.size(ls).alias("n"), (F.size(ls) - F.size(F.array_distinct(ls))).alias("dup")),
    )
    of_words, of_lines = free_name(docs, "of_words"), free_name(docs, "of_lines")
    return docs.select(
        "*",
        _bound(_words(text), _word_counts).alias(of_words),
        lines.alias(of_lines),
        F.length(F.translate(text, WHITE_SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, _SYMBOLS, ""))).cast("long").alias("n_symbols"),
    ).select(
        *[F.col(f"`{c}`") for c in docs.columns],
        f"{of_words}.n_words",
        "word_chars",
        "n_symbols",
        F.col(f"{of_lines}.n").cast("long").alias("n_lines"),
        F.col(f"{of_lines}.dup").cast("long").alias("n_dup_lines"),
        f"{of_words}.n_repeat_words",
        f"{of_words}.n_stop_words",
    )


def apply_rules(docs: DataFrame, rules=RULES, text_col: str = "text") -> DataFrame:
    """Measure each text and add ``failed_rules`` (names of the metrics out of range) and ``kept``.

    ``rules`` is a table of (metric, smallest, largest, least words); it becomes one
    expression. Texts without words fail the rule on their number of words only.
    """
    measured = measure_text(without(docs, "failed_rules", "kept"), text_col)
    n_words, n_lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    metrics = {
        "n_words": F.col("n_words"),
        "mean_word_chars": F.col("word_chars") / n_words,
        "symbols_per_word": F.col("n_symbols") / n_words,
        "repeat_word_ratio": F.col("n_repeat_words") / n_words,
        "stop_word_ratio": F.col("n_stop_words") / n_words,
        "dup_line_ratio": F.col("n_dup_lines") / n_lines,
    }
    checks = []
    for metric, least, most, from_words in rules:
        out_of_range = F.lit(False)
        if least is not None:
            out_of_range |= metrics[metric] < least
        if most is not None:
            out_of_range |= metrics[metric] > most
        applies = F.col("n_words") >= from_words if metric == "n_words" else F.col("n_words") >= max(from_words, 1)
        checks.append(F.when(applies & out_of_range, F.lit(metric)))
    failed = F.array_compact(F.array(*checks))
    return measured.withColumn("failed_rules", failed).withColumn("kept", F.size("failed_rules") == 0)
