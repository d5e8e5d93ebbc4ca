"""Groups of near-duplicate documents, by MinHash candidates and sequential verification."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import lgamma

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import saved
from .components import connected_components
from .hashing import mix, shingle_set

BANDS, ROWS = 32, 8
# Signature values compared before the next decision.
BATCH = 32
_rng = np.random.default_rng(85)
_FACTORS = _rng.integers(1, 2**63 - 1, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _rng.integers(0, 2**64 - 1, BANDS * ROWS, dtype=np.uint64)
# A group larger than this many documents or shingles is verified in parts, pair by pair.
PART_DOCS, PART_SHINGLES = 4_000, 4_000_000


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the hash functions."""
    least = np.full(BANDS * ROWS, np.uint64(2**64 - 1))
    for at in range(0, len(shingles), 512):
        block = shingles[at : at + 512]
        np.minimum(least, (_FACTORS[:, None] * block + _SHIFTS[:, None]).min(axis=1), out=least)
    return least


def band_hashes(sig: np.ndarray) -> np.ndarray:
    """One hash per band of the signature; equal ones make two documents candidates."""
    bands = sig.reshape(BANDS, ROWS)
    total = np.arange(1, BANDS + 1, dtype=np.uint64)
    for r in range(ROWS):
        total = mix(total + bands[:, r])
    return total


@lru_cache(maxsize=None)
def least_matches(similarity: float, miss: float) -> tuple[int, ...]:
    """Per number of compared batches, the fewest equal values that keep a pair alive.

    With a uniform prior, the similarity of a pair with m of n equal signature values has
    a Beta(m + 1, n - m + 1) posterior. A pair is given up when the posterior probability
    of at least ``similarity`` falls below ``miss``.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    bounds = []
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        for m in range(n + 1):
            log = lgamma(n + 2) - lgamma(m + 1) - lgamma(n - m + 1) + m * np.log(grid) + (n - m) * np.log1p(-grid)
            if np.exp(log)[grid >= similarity].sum() / len(grid) >= miss:
                break
        bounds.append(m)
    return tuple(bounds)


def _alive(sigs: np.ndarray, one: int, others: np.ndarray, bounds: tuple[int, ...]) -> np.ndarray:
    """Those of ``others`` that no batch of signature values rules out as similar to ``one``."""
    equal = np.zeros(len(others), np.int64)
    for k, bound in enumerate(bounds):
        part = slice(k * BATCH, (k + 1) * BATCH)
        equal += (sigs[others, part] == sigs[one, part]).sum(axis=1)
        keep = equal >= bound
        others, equal = others[keep], equal[keep]
        if not len(others):
            break
    return others


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    shared = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def spanning_links(sets: list[np.ndarray], percent: int, miss: float) -> list[tuple[int, int]]:
    """Links that connect all documents of a group that similar pairs connect.

    Walks the group from document to document: each one is compared only with those not
    reached yet, so a group of n documents gives fewer than n links. Candidates share a
    band, survive the signature batches, and are confirmed on their full sets.
    """
    sigs = np.stack([signature(s) for s in sets])
    bands = np.stack([band_hashes(s) for s in sigs])
    bounds = least_matches(percent / 100, miss)
    todo, links = np.arange(len(sets)), []
    while len(todo):
        front, todo = [int(todo[0])], todo[1:]
        while front and len(todo):
            one = front.pop()
            near = todo[(bands[todo] == bands[one]).any(axis=1)]
            found = [int(o) for o in _alive(sigs, one, near, bounds) if _similar(sets[one], sets[o], percent)]
            if found:
                links += [(one, o) for o in found]
                front += found
                todo = todo[~np.isin(todo, found)]
    return links


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, hashes, bands = [], [], []
        for text in batch["text"].to_pylist():
            shingles = shingle_set(text)
            sizes.append(len(shingles))
            # Two sums over the set name it: equal sets agree, others do not.
            hashes.append([int(mix(shingles + np.uint64(k)).sum(dtype=np.uint64)) for k in (1, 2)])
            bands.append(band_hashes(signature(shingles)).view(np.int64) if len(shingles) else None)
        sums = np.array(hashes, np.uint64).reshape(-1, 2).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(sizes, pa.int64()), pa.array(sums[:, 0]), pa.array(sums[:, 1]), pa.array(bands, pa.list_(pa.int64()))],
            ["id", "n_shingles", "set_a", "set_b", "bands"],
        )


def find_near_duplicates(docs: DataFrame, percent: int = 85, miss: float = 1e-6, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Group documents whose sets of five-word shingles are at least ``percent`` % similar.

    Returns per row of ``docs`` the id column, ``n_shingles``, ``component_id`` (the smallest
    id reachable over similar pairs) and ``kept`` (the id is the component's).

    1. Texts with equal sets become one, so copies never meet again.
    2. Documents that share a band of their MinHash signature are put in one group.
    3. Each group is verified by ``spanning_links``, large ones in parts (see
       ``verify_groups``). A task returns fewer links than it has documents.
    4. The links' connected components are the result.

    A pair at the threshold shares no band with a probability of 4 in 100,000, and is given
    up with ``miss``.

    * Texts without words have no shingles and are linked with nothing.
    * Texts of fewer than five words have one shingle, the whole sequence of words.
    * Repeated rows with one id are one document, and each comes back. If their texts
      differ, the document is linked with whatever either text is linked with.
    * Rows without an id come back on their own, kept, with a NULL component.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {kind}, n_shingles long, set_a long, set_b long, bands array<long>"
    described = saved(texts.mapInArrow(_describe, schema), "shingle-sets")
    filled = described.where("id IS NOT NULL AND n_shingles > 0")

    one_set = filled.groupBy("set_a", "set_b").agg(
        F.min("id").alias("rep"),
        F.max("id").alias("last"),
        F.first("n_shingles").alias("n_shingles"),
        F.first("bands").alias("bands"),
    )
    sets = saved(one_set, "distinct-sets")
    copies = (
        filled.select("set_a", "set_b", "id")
        .join(sets.where("rep < last").select("set_a", "set_b", "rep"), ["set_a", "set_b"])
        .select(F.col("id").alias("a"), F.col("rep").alias("b"))
    )

    in_band = sets.select("rep", F.explode("bands").alias("band"))
    shared = in_band.groupBy("band").agg(F.min("rep").alias("first"), F.max("rep").alias("last")).where("first < last")
    # Written first, so that a band that very many documents share can be split over tasks.
    candidates = in_band.join(saved(shared, "shared-bands"), "band").select(F.col("rep").alias("a"), F.col("first").alias("b"))
    groups = connected_components(candidates)
    groups = saved(groups.union(groups.select("component", "component").distinct()), "candidate-groups")

    links = verify_groups(texts, groups, sets, percent, miss)
    components = connected_components(links.union(copies))
    return (
        described.select("id", "n_shingles")
        .join(components, F.col("id") == F.col("node"), "left")
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            F.coalesce("component", "id").alias("component_id"),
            (F.coalesce("component", "id").eqNullSafe(F.col("id"))).alias("kept"),
        )
    )


def verify_groups(texts: DataFrame, groups: DataFrame, sets: DataFrame, percent: int, miss: float) -> DataFrame:
    """Links (a, b) between similar documents that span each candidate group.

    ``texts`` has id and text, ``groups`` node and component, ``sets`` rep and n_shingles.

    Groups that fit one task are verified there. A larger one is dealt into parts: each part
    is verified on its own, then the first document of every cluster found stands for it,
    and these are verified in the same way. Copies of one text end up in one cluster that
    way, and each was sent once or twice. Only groups that still hold several clusters have
    their parts compared pair by pair, as links between any two members count.
    """
    dealt = _deal(groups, sets)
    links = saved(_verify(texts, dealt, percent, miss), "links-within-parts")
    large = dealt.where("parts > 1")
    if not large.head(1):
        return links

    large = saved(large, "large-groups")
    clusters = saved(_clusters(large, links), "clusters")
    first = clusters.where("node = cluster").select("node", "component")
    links = links.union(saved(_verify(texts, _deal(first, sets), percent, miss), "links-between-clusters"))
    open_groups = _clusters(large, links).groupBy("component").agg(F.min("cluster").alias("one"), F.max("cluster").alias("other")).where("one < other")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    pairs = (
        large.join(saved(open_groups.select("component"), "open-groups"), "component")
        .select("node", "component", "i", other)
        .where("i <> other")
        .select("node", "component", F.least("i", "other").alias("i"), F.greatest("i", "other").alias("j"))
    )
    return links.union(_verify(texts, pairs, percent, miss))


def _deal(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Groups (node, component) dealt into as many ``parts`` as their size needs; ``i`` and ``j`` are a node's part."""
    parts = F.ceil(F.greatest(F.count("*") / PART_DOCS, F.sum("n_shingles") / PART_SHINGLES)).cast("int")
    sized = groups.join(sets, F.col("node") == F.col("rep")).groupBy("component").agg(parts.alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    return groups.join(saved(sized, "group-sizes"), "component").select("node", "component", "parts", part.alias("i"), part.alias("j"))


def _clusters(members: DataFrame, links: DataFrame) -> DataFrame:
    """The members with ``cluster``, the smallest document that links connect them with."""
    found = connected_components(links).withColumnsRenamed({"node": "linked", "component": "cluster"})
    return members.join(found, F.col("node") == F.col("linked"), "left").select(
        "node", "component", F.coalesce("cluster", "node").alias("cluster")
    )


def _verify(texts: DataFrame, dealt: DataFrame, percent: int, miss: float) -> DataFrame:
    """Links found in each part (component, i, j) of ``dealt``, one task per part."""
    kind = texts.schema["id"].dataType.simpleString()

    def verify(group: pa.Table) -> pa.Table:
        ids = group["id"]
        links = spanning_links([shingle_set(t) for t in group["text"].to_pylist()], percent, miss)
        a, b = ([link[k] for link in links] for k in (0, 1))
        return pa.table({"a": ids.take(pa.array(a, pa.int64())), "b": ids.take(pa.array(b, pa.int64()))})

    return (
        texts.join(dealt, F.col("id") == F.col("node"))
        .select("component", "i", "j", "id", "text")
        .groupBy("component", "i", "j")
        .applyInArrow(verify, f"a {kind}, b {kind}")
    )
