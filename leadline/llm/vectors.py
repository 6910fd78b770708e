"""Near-duplicate embeddings, found with navigable small-world graphs.

Vectors of one label are dealt into shards of bounded size. Over each shard a hierarchical
navigable small-world graph (HNSW) is built: every vector is linked to close but mutually
distant neighbours, and sparser upper layers give searches a start. All vectors of the
label are then searched in every shard, many at a time. A search keeps a beam of the best
vectors found; it is repeated with a wider beam for vectors whose beam is full of
duplicates, and for all vectors until a comparison with brute force on a sample finds the
wanted recall. Every pair is verified by its cosine in double precision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.operators.components import connected_components
from leadline.sources.checkpoints import ScratchTables

LEAST_COSINE = 0.98
SHARD_ROWS = 8_000
SHARDS_PER_TASK = 4
NEIGHBOURS = 12
BEAM = 32
AUDITED = 64
LEAST_RECALL = 0.98
SEARCHED_AT_ONCE = 512
#: A beam of this fraction of a shard costs more than comparing with the whole shard, which is done instead.
SCAN_FROM = 16


class Layer:
    """One layer of the graph: up to ``2 * NEIGHBOURS`` links per vector, -1 where there is none."""

    def __init__(self, data: np.ndarray):
        self.data = data
        self.links = np.full((len(data), 2 * NEIGHBOURS), -1, np.int64)

    def search(self, queries: np.ndarray, entries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """(vectors, cosines) of the best found per query, best first; -1 fills up."""
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(self.data) + 1), bool)
        seen[:, -1] = True
        seen[rows, entries] = True
        found = np.full((len(queries), beam), -1)
        cosine = np.full((len(queries), beam), -np.inf, np.float32)
        width = min(beam, entries.shape[1])
        close = np.einsum("qed,qd->qe", self.data[entries], queries)
        best = np.argsort(-close, axis=1, kind="stable")[:, :width]
        found[:, :width], cosine[:, :width] = entries[rows, best], close[rows, best]
        done = found < 0
        active = np.arange(len(queries))
        while len(active):
            at = np.argmin(done[active], axis=1)  # the beam is sorted: the first open vector is the best one
            open_ = ~done[active, at]
            active, at = active[open_], at[open_]
            done[active, at] = True
            near = self.links[found[active, at]]
            fresh = ~seen[active[:, None], near]
            seen[active[:, None], near] = True
            close = np.einsum("qed,qd->qe", self.data[near], queries[active])
            close[~fresh] = -np.inf
            every = np.concatenate([cosine[active], close], axis=1)
            order = np.argsort(-every, axis=1, kind="stable")[:, :beam]
            pick = np.arange(len(active))[:, None]
            cosine[active] = every[pick, order]
            found[active] = np.concatenate([found[active], np.where(fresh, near, -1)], axis=1)[pick, order]
            done[active] = np.concatenate([done[active], ~fresh], axis=1)[pick, order]
        return found, cosine

    def choose(self, owners: np.ndarray, candidates: np.ndarray, most: int) -> np.ndarray:
        """Per owner up to ``most`` candidates, each closer to the owner than to those chosen before it."""
        vectors = self.data[candidates]
        close = np.einsum("ocd,od->oc", vectors, self.data[owners])
        close[(candidates < 0) | (candidates == owners[:, None])] = -np.inf
        rows = np.arange(len(owners))[:, None]
        order = np.argsort(-close, axis=1, kind="stable")
        candidates, close, vectors = candidates[rows, order], close[rows, order], vectors[rows, order]
        between = np.matmul(vectors, vectors.transpose(0, 2, 1))
        chosen = np.zeros(candidates.shape, bool)
        for c in range(candidates.shape[1]):
            rival = np.where(chosen, between[:, c], -np.inf).max(axis=1)
            repeated = (chosen & (candidates == candidates[:, c:c + 1])).any(axis=1)
            chosen[:, c] = np.isfinite(close[:, c]) & (rival < close[:, c]) & ~repeated & (chosen.sum(axis=1) < most)
        kept = np.where(chosen, candidates, -1)
        kept = np.take_along_axis(kept, np.argsort(~chosen, axis=1, kind="stable"), axis=1)[:, :most]
        return np.pad(kept, ((0, 0), (0, most - kept.shape[1])), constant_values=-1)

    def insert(self, new: np.ndarray, candidates: np.ndarray) -> None:
        """Links the vectors ``new`` both ways with the best of their candidates."""
        mine = self.choose(new, candidates, NEIGHBOURS)
        self.links[new, :NEIGHBOURS] = mine
        source, target = np.repeat(new, NEIGHBOURS), mine.ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        owners, first, count = np.unique(target, return_index=True, return_counts=True)
        for turn in range(0, int(count.max(initial=0)), 2 * NEIGHBOURS):
            left = count > turn
            offers = turn + np.arange(2 * NEIGHBOURS)
            place = np.minimum(first[left, None] + offers, len(source) - 1)
            extra = np.where(offers < count[left, None], source[place], -1)
            both = np.concatenate([self.links[owners[left]], extra], axis=1)
            self.links[owners[left]] = self.choose(owners[left], both, 2 * NEIGHBOURS)


class Graph:
    """An HNSW graph over unit vectors; vector i's top layer is drawn from a fixed random series."""

    def __init__(self, data: np.ndarray):
        self.data = data
        top = np.minimum((-np.log(1 - np.random.default_rng(5).random(len(data))) / np.log(NEIGHBOURS)).astype(int), 4)
        self.order = np.argsort(-top, kind="stable")
        self.sizes = [int((top >= level).sum()) for level in range(top.max(initial=0), -1, -1)]
        self.layers: list[Layer] = []
        for size in self.sizes:
            layer, done = Layer(data), 0
            while done < size:
                new = self.order[done:min(size, done + min(SEARCHED_AT_ONCE, max(64, done)))]
                among = np.argsort(-(data[new] @ data[new].T), axis=1, kind="stable")[:, :NEIGHBOURS + 1]
                candidates = new[among]
                if done:
                    entries = self._descend(data[new]) if self.layers else np.full((len(new), 1), self.order[0])
                    known = layer.search(data[new], entries, BEAM)[0]
                    candidates = np.concatenate([candidates, known], axis=1)
                layer.insert(new, candidates)
                done += len(new)
            self.layers.append(layer)

    def _descend(self, queries: np.ndarray) -> np.ndarray:
        """The start of a search in the next layer: the best vector of each finished one."""
        entries = np.full((len(queries), 1), self.order[0])
        for layer in self.layers:
            entries = layer.search(queries, entries, 4)[0][:, :1]
        return entries

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        entries = np.full((len(queries), 1), self.order[0])
        for layer in self.layers[:-1]:
            entries = layer.search(queries, entries, 4)[0][:, :1]
        return self.layers[-1].search(queries, entries, beam)


def close_pairs(graph: Graph, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """(query, vector) pairs with about ``least`` cosine or more, with audited recall."""
    size, beam = len(graph.data), BEAM
    loose = least - 1e-4
    sample = np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int)
    truth = queries[sample] @ graph.data.T >= loose
    while beam * SCAN_FROM < size:
        found = graph.search(queries[sample], beam)
        hit = (found[1] >= loose).sum()
        if hit >= LEAST_RECALL * truth.sum():
            break
        beam *= 2
    sources, targets = [], []
    waiting, width = np.arange(len(queries)), beam
    while len(waiting):
        wider = []
        for at in range(0, len(waiting), SEARCHED_AT_ONCE):
            part = waiting[at:at + SEARCHED_AT_ONCE]
            if width * SCAN_FROM >= size:
                row, column = np.nonzero(queries[part] @ graph.data.T >= loose)
            else:
                found, cosine = graph.search(queries[part], width)
                full = cosine[:, -1] >= loose
                wider.append(part[full])
                row, place = np.nonzero((cosine >= loose) & ~full[:, None])
                column = found[row, place]
            sources.append(part[row])
            targets.append(column)
        waiting, width = np.concatenate(wider) if wider else waiting[:0], 4 * width
    return np.concatenate([*sources, np.zeros(0, int)]), np.concatenate([*targets, np.zeros(0, int)])


def link_shard(rows: pd.DataFrame, least: float, inner: bool = True) -> pd.DataFrame:
    """Links of one shard with itself and with the shards searched in it, as counts and roots.

    ``rows``: node, weight (equal vectors behind the node), shard, home (the shard searched
    in) and vector. Returns per node with links the number of vectors linked and one
    connected node of the task. Without ``inner`` the shard's own vectors are not searched.
    """
    vectors = np.stack(rows["vector"].to_numpy()).astype(np.float64)
    exact = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    units = exact.astype(np.float32)
    inside = np.flatnonzero((rows["shard"] == rows["home"]).to_numpy())
    if not len(inside):
        return pd.DataFrame({"node": [], "links": [], "root": []})
    home = np.zeros(len(rows), bool)
    home[inside] = True
    asked = np.arange(len(rows)) if inner else np.flatnonzero(~home)
    query, vector = close_pairs(Graph(units[inside]), units[asked], least) if len(asked) else (asked, asked)
    query, vector = asked[query], inside[vector]
    low, high = np.where(home[query], np.minimum(query, vector), query), np.where(home[query], np.maximum(query, vector), vector)
    pairs = np.unique(np.column_stack([low, high])[low != high], axis=0)
    cosine = np.concatenate([np.einsum("pd,pd->p", exact[p[:, 0]], exact[p[:, 1]])
                             for p in np.array_split(pairs, len(pairs) // 100_000 + 1)])
    a, b = pairs[cosine >= least].T
    weight = rows["weight"].to_numpy()
    links = np.bincount(a, weight[b], len(rows)) + np.bincount(b, weight[a], len(rows))
    roots = np.arange(len(rows))
    while (roots[a] != roots[b]).any():
        smaller = np.minimum(roots[a], roots[b])
        np.minimum.at(roots, np.concatenate([roots[a], roots[b]]), np.concatenate([smaller, smaller]))
        roots = roots[roots]
    nodes, linked = rows["node"].to_numpy(), np.flatnonzero(links)
    return pd.DataFrame({"node": nodes[linked], "links": links[linked].astype(np.int64), "root": nodes[roots[linked]]})


def near_duplicate_vectors(vectors: DataFrame, least: float = LEAST_COSINE, shard_rows: int = SHARD_ROWS,
                           id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(id, n_links, component_id, kept) per row of ``vectors``.

    Two vectors are linked if their labels are equal and not null and their cosine is at
    least ``least``. ``n_links`` counts the other rows linked directly, ``component_id`` is
    the smallest id reachable over links, itself included, and ``kept`` marks the row that
    has it. Null and zero vectors, and those with null or non-finite components, link with
    nothing. Equal vectors of a label are searched once and counted in full. Vectors of
    different length are never linked.
    """
    tables = ScratchTables(vectors.sparkSession, "vectors")
    parts = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    size = F.sqrt(F.aggregate("parts", F.lit(0.0), lambda s, x: s + x * x))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), parts.alias("parts"))
    usable = (F.col("label").isNotNull() & F.col("id").isNotNull() & F.coalesce(size > 0, F.lit(False))
              & ~F.coalesce(F.exists("parts", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))), F.lit(True)))
    rows = tables.write(rows.withColumn("usable", usable)
                        .withColumn("same", F.when(F.col("usable"), F.sha2(F.to_json(F.struct("label", "parts")), 256))), "rows")
    nodes = tables.write(rows.where("usable").groupBy("same").agg(
        F.min("id").alias("node"), F.count(F.lit(1)).alias("weight"), F.first("label").alias("label"),
        F.first("parts").alias("vector")).withColumn("space", F.struct("label", F.size("vector").alias("length"))), "nodes")
    shards = nodes.groupBy("space").agg(F.ceil(F.count(F.lit(1)) / shard_rows).cast("int").alias("shards"))
    dealt = nodes.join(shards, "space").withColumn("shard", F.pmod(F.xxhash64("node"), F.col("shards")).cast("int"))
    # A pair of shards is searched once, in the one of lower number. Each task builds one
    # shard's graph and searches its own vectors and those of a few other shards.
    homes = F.sequence(F.lit(0), F.col("shard"))
    group = F.floor((F.col("shard") - F.col("home")) / SHARDS_PER_TASK)
    searched = dealt.withColumn("home", F.explode(homes)).withColumn("task", F.when(
        F.col("shard") == F.col("home"), F.sequence(F.lit(0), F.floor((F.col("shards") - 1 - F.col("home")) / SHARDS_PER_TASK)))
        .otherwise(F.array(group))).withColumn("task", F.explode("task"))
    kind = vectors.schema[id_col].dataType.simpleString()

    def link(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return link_shard(rows, least, inner=key[2] == 0)

    links = tables.write(searched.select("space", "home", "task", "node", "weight", "shard", "vector")
                         .groupBy("space", "home", "task").applyInPandas(link, f"node {kind}, links long, root {kind}"), "links")
    classes = connected_components(links, "node", "root").withColumnsRenamed({"v": "node", "label": "class"})
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    named = tables.write(nodes.select("same", "node", "weight").join(counted, "node", "left").join(classes, "node", "left")
                         .select("same", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links"),
                                 F.coalesce("class", "node").alias("class")), "named")
    component = F.coalesce("class", "id")
    return rows.join(named, "same", "left").select(
        F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"))
