"""Licence detection: ordered signature rules, of which the strongest one explains each passage."""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import LongType, StructField, StructType

from .common import without
from .license_rules import Rule, build_rules

# Bytes as words see them: A-Z in lower case, other ASCII than letters and digits as spaces.
_AS_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
FOUND = pa.list_(
    pa.struct([("label", pa.string()), ("confidence", pa.float64()), ("start", pa.int64()), ("end", pa.int64()),
               ("fixed", pa.bool_()), ("kept", pa.bool_())])
)


def by_keyword(rules: list[Rule]) -> dict[bytes, list[tuple[int, Rule]]]:
    """Rules with their place in the order, grouped by the keyword that a text must hold."""
    groups = defaultdict(list)
    for place, rule in enumerate(rules):
        groups[rule.keyword].append((place, rule))
    return dict(groups)


class _Spans:
    """Accepted intervals, none inside another, so that both ends rise together."""

    def __init__(self) -> None:
        self.starts, self.ends = [], []

    def holds(self, start: int, end: int) -> bool:
        at = bisect_right(self.starts, start)
        return at > 0 and self.ends[at - 1] >= end

    def add(self, start: int, end: int) -> None:
        first = last = bisect_right(self.starts, start - 1)
        while last < len(self.starts) and self.ends[last] <= end:
            last += 1
        self.starts[first:last], self.ends[first:last] = [start], [end]


def scan(text: bytes | None, groups: dict[bytes, list[tuple[int, Rule]]]) -> tuple[int, list[dict]]:
    """Number of words and the detections of one text, in order of place."""
    words = (text or b"").translate(_AS_WORDS).split()
    plain = b" " + b" ".join(words) + b" "
    spans = [
        (-rule.confidence, place, *match.span(), rule)
        for keyword, rules in groups.items()
        if keyword in plain
        for place, rule in rules
        for match in rule.pattern.finditer(plain)
    ]
    accepted, found = _Spans(), []
    # The strongest first; of equals the longest, then the earlier rule.
    for _, place, start, end, rule in sorted(spans, key=lambda s: (s[0], s[2] - s[3], s[1], s[2])):
        kept = rule.fixed or not accepted.holds(start, end)
        if kept and not rule.fixed:
            accepted.add(start, end)
        found.append((start, end, place, rule, kept))
    found.sort(key=lambda f: f[:3])
    word, at, detections = -1, 0, []
    for start, end, _, rule, kept in found:
        word, at = word + plain.count(b" ", at, start), start
        length = plain.count(b" ", start, end) + 1
        detections.append({"label": rule.label, "confidence": rule.confidence, "start": word, "end": word + length,
                           "fixed": rule.fixed, "kept": kept})
    return len(words), detections


def scan_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``n_words`` and ``licenses`` to every document: what licences its whole text names.

    Words are runs of letters, digits and all non-ASCII characters. Each detection has a
    ``label``, a ``confidence`` (0 to 1), its words from ``start`` up to ``end``, and
    whether it was ``kept``: a detection inside a stronger one is not. Those of ``fixed``
    rules, the plain names of common licences, are always kept and suppress no others.

    * NULL and empty texts have no words and no detections.
    * Repeated rows each come back.
    * Input columns called ``n_words`` or ``licenses`` are replaced.
    """
    docs = without(docs, "n_words", "licenses")
    at, groups = docs.columns.index(text_col), by_keyword(build_rules())

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scanned = [scan(text, groups) for text in batch.column(at).cast(pa.binary()).to_pylist()]
            n_words, found = pa.array([n for n, _ in scanned], pa.int64()), pa.array([f for _, f in scanned], FOUND)
            yield pa.RecordBatch.from_arrays([*batch.columns, n_words, found], [*batch.schema.names, "n_words", "licenses"])

    added = [StructField("n_words", LongType()), StructField("licenses", from_arrow_type(FOUND))]
    return docs.mapInArrow(find, StructType([*docs.schema.fields, *added]))
