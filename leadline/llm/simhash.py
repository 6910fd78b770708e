"""Near-duplicate documents by SimHash fingerprints, compared in binary tries.

A fingerprint has a bit set when more than half of the document's word shingles have it
set in their 64-bit hash, so similar texts get fingerprints that differ in few bits.
Finding all fingerprints within a few bits of each other is a self-join of the binary
trie over them: pairs of nodes are walked down together, the bits in which their paths
differ are added up, and a pair is dropped as soon as it exceeds the error budget.

To spread the trie over a cluster, the free bits are cut into one block more than the
budget. Two fingerprints within the budget agree in at least one block, so it suffices
to join, for each block, the sub-tries whose block is equal. A sub-trie with more than a
partition's fair share of the fingerprints is cut again along its remaining free bits.
Exact copies of a fingerprint are one leaf, which bounds a sub-trie by its free bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.operators.components import connected_components
from leadline.sources.checkpoints import ScratchTables

BITS = 64
HASH_SEED = 42
PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of one text; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A text of
    fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[i:j], HASH_SEED)
                          for i, j in zip(starts[:n].tolist(), ends[-n:].tolist())), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for part in range(0, n, PAIRS_AT_ONCE // BITS):
        block = hashes[part:part + PAIRS_AT_ONCE // BITS].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, bits) per document, ``bits`` being the fingerprint as a signed long."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return docs.select(F.col(id_col).alias("id"), simhash(text_col).alias("bits"))


# The trie join ------------------------------------------------------------------------
def _blocks(free: int, count: int) -> list[int]:
    """Cuts the set bits of ``free`` into ``count`` masks of about equal size."""
    places = [b for b in range(BITS) if free >> b & 1]
    cuts = [len(places) * i // count for i in range(count + 1)]
    return [sum(1 << b for b in places[i:j]) for i, j in zip(cuts, cuts[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def trie_pairs(keys: np.ndarray, groups: np.ndarray, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j) of all keys of equal group that differ in at most ``budget`` bits.

    ``keys`` (uint64) must be sorted within each run of equal ``groups`` and distinct
    there. A trie node is a range of the sorted keys; all node pairs of a level are
    advanced at once, in portions that bound memory.
    """
    edges = np.flatnonzero(np.diff(groups, prepend=groups[:1] - 1)) if len(groups) else np.zeros(0, np.int64)
    ends = np.append(edges[1:], len(groups))
    pending = [(BITS - 1, edges, ends, edges, ends, np.zeros(len(edges), np.int8))]
    ones_before: dict[int, np.ndarray] = {}
    while pending:
        bit, a, a_end, b, b_end, differing = pending.pop()
        if bit < 0:
            links = a != b
            yield a[links], b[links]
            continue
        if len(a) > PAIRS_AT_ONCE:
            half = len(a) // 2
            pending += [(bit, *(x[s] for x in (a, a_end, b, b_end, differing)))
                        for s in (slice(half), slice(half, None))]
            continue
        if bit not in ones_before:
            ones_before[bit] = np.concatenate(([0], np.cumsum(keys >> np.uint64(bit) & np.uint64(1)))).astype(np.int64)
        ones = ones_before[bit]
        a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        same = a == b
        children = [(a, a_mid, b, b_mid, differing), (a_mid, a_end, b_mid, b_end, differing),
                    (a, a_mid, b_mid, b_end, differing + 1),
                    tuple(x[~same] for x in (a_mid, a_end, b, b_mid, differing + 1))]
        merged = [np.concatenate(x) for x in zip(*children)]
        a, a_end, b, b_end, differing = merged
        alive = (a < a_end) & (b < b_end) & (differing <= budget) & ((a != b) | (a_end - a > 1))
        if alive.any():
            pending.append((bit - 1, *(x[alive] for x in merged)))


def spanning_links(a: np.ndarray, b: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Merges links (a, b) into ``roots``, where each position points to its class's smallest."""
    while True:
        low = np.minimum(roots[a], roots[b])
        before = roots.copy()
        np.minimum.at(roots, before[a], low)
        np.minimum.at(roots, before[b], low)
        roots[:] = roots[roots]
        if (roots[a] == roots[b]).all() and (roots == roots[roots]).all():
            return roots


def linked_fingerprints(leaves: DataFrame, max_distance: int) -> DataFrame:
    """(a, b) links that connect all distinct fingerprints within ``max_distance`` bits.

    ``leaves`` has one row (node, bits) per distinct fingerprint. Links that follow from
    others of the same sub-trie are left out, so the components are those of all links
    while a dense cloud of fingerprints costs one link per fingerprint.
    """
    tables = ScratchTables(leaves.sparkSession, "simhash")
    parts = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    masks = {"": (1 << BITS) - 1}
    rest = leaves.select("node", "bits", F.lit("").alias("path"), F.lit(0).cast("long").alias("group"))
    ready = []
    while True:
        cut = {p + str(i): (m, free) for p, free in masks.items()
               for i, m in enumerate(_blocks(free, max_distance + 1))}
        mask = F.create_map(*[F.lit(x) for p, (m, _) in cut.items() for x in (p, _signed(m))])
        spread = (rest.withColumn("block", F.explode(F.array([F.lit(str(i)) for i in range(max_distance + 1)])))
                  .withColumn("path", F.concat("path", "block"))
                  .withColumn("group", F.xxhash64("group", "path", F.col("bits").bitwiseAND(mask[F.col("path")])))
                  .select("node", "bits", "path", "group"))
        spread = tables.write(spread, "tries")
        masks = {p: free & ~m for p, (m, free) in cut.items()}
        sizes = tables.write(spread.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "sizes")
        total = sizes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        share = max(256, total // parts)
        fits_anyway = all(bin(free).count("1") <= 8 for free in masks.values())
        small = sizes if fits_anyway else sizes.where(F.col("n") <= share)
        ready.append(spread.join(small.select("group"), "group").select("group", "node", "bits"))
        large = sizes.where(F.col("n") > share)
        if fits_anyway or large.isEmpty():
            break
        rest = spread.join(large.select("group"), "group").select("node", "bits", "path", "group")

    node_type = leaves.schema["node"].dataType.simpleString()

    def join_tries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = pd.concat([pd.DataFrame({"group": [], "node": [], "bits": []}, dtype="int64"), *batches])
        group, bits = table["group"].to_numpy(np.int64), table["bits"].to_numpy(np.int64).view(np.uint64)
        order = np.lexsort((bits, group))
        nodes, roots = table["node"].to_numpy()[order], np.arange(len(order))
        for a, b in trie_pairs(bits[order], group[order], max_distance):
            spanning_links(a, b, roots)
        linked = np.flatnonzero(roots != np.arange(len(roots)))
        yield pd.DataFrame({"a": nodes[linked], "b": nodes[roots[linked]]})

    every = ready[0]
    for more in ready[1:]:
        every = every.unionByName(more)
    return every.repartition("group").mapInPandas(join_tries, f"a {node_type}, b {node_type}")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint, component_id) per row of ``docs``.

    ``fingerprint`` is 16 lower-case hex digits. ``component_id`` is the smallest id that
    can be reached over fingerprints at most ``max_distance`` bits apart, itself included.
    Null, empty and blank texts have the fingerprint zero and link like any other; a row
    without an id has no part in the links and takes the component of its fingerprint, if
    any. Rows that repeat an id are all returned. An empty table gives an empty result.
    """
    tables = ScratchTables(docs.sparkSession, "fingerprints")
    marks = tables.write(fingerprints(docs, shingle_words, id_col, text_col), "documents")
    leaves = tables.write(marks.groupBy("bits").agg(F.min("id").alias("node")), "leaves")
    links = linked_fingerprints(leaves.where("node is not null"), max_distance)
    classes = connected_components(links).withColumnsRenamed({"v": "node", "label": "class"})
    named = tables.write(leaves.join(classes, "node", "left").select("bits", F.coalesce("class", "node").alias("class")), "classes")
    return marks.join(named, "bits").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.col("class").alias("component_id"))


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents whose group holds a smaller id; all columns stay.

    Rows without an id cannot be compared and stay.
    """
    found = near_duplicates(docs, shingle_words, max_distance, id_col, text_col)
    spare = found.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col))
    return docs.join(spare.distinct(), id_col, "left_anti").select(docs.columns)
