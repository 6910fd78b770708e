"""Near-duplicate groups of documents and vectors against brute force, and the pipeline.

All texts, credentials and vectors here are made up for the tests.
"""

from __future__ import annotations

import os

import numpy as np
import pytest

from leadline.llm import simhash, vectors


def components(near: np.ndarray) -> np.ndarray:
    """Smallest position reachable over a matrix of links."""
    label = np.arange(len(near))
    while True:
        new = np.array([label[row].min() for row in near | np.eye(len(near), dtype=bool)])
        if (new == label).all():
            return label
        label = new


def test_trie_join_finds_every_pair_within_the_budget():
    rng = np.random.default_rng(0)
    keys = set(rng.integers(0, 1 << 63, 200, dtype=np.uint64).tolist())
    for key in sorted(keys)[:40]:
        keys |= {key ^ sum(1 << int(b) for b in set(rng.integers(0, 64, 3))) for _ in range(12)}
    keys = np.array(sorted(keys), np.uint64)
    for budget in (0, 1, 2, 5):
        got = {(min(p), max(p)) for a, b in simhash.trie_pairs(keys, np.zeros(len(keys), int), budget) for p in zip(a.tolist(), b.tolist())}
        near = np.bitwise_count(keys[:, None] ^ keys[None]) <= budget
        assert got == {(i, j) for i, j in zip(*np.nonzero(near)) if i < j}


def test_fingerprint_by_definition():
    import xxhash

    text = "The  quick\tBROWN fox jumps over É the the the"
    words = text.replace("BROWN", "brown").replace("The", "the").replace("\t", " ").split(" ")
    words = [w for w in words if w]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(len(words) - 2)]
    assert simhash.fingerprint(text, 3) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint("One", 3) == xxhash.xxh64_intdigest(b"one", 42)
    assert simhash.fingerprint(None, 3) == simhash.fingerprint(" \n", 3) == 0


def test_groups_of_fingerprints_equal_brute_force_with_a_dense_cloud(spark):
    """A cloud of 1,500 fingerprints around one centre forces sub-tries to be cut again."""
    rng = np.random.default_rng(4)
    bits = {int(x) for x in rng.integers(0, 1 << 63, 300)}
    while len(bits) < 1800:
        bits.add(123456789 ^ sum(1 << int(b) for b in set(rng.integers(0, 62, 4))))
    bits = sorted(bits)
    leaves = spark.createDataFrame([(i, b) for i, b in enumerate(bits)], "node long, bits long")
    links = simhash.linked_fingerprints(leaves, 2).collect()
    near, want = np.zeros((len(bits), len(bits)), bool), np.array(bits, np.uint64)
    for a, b in links:
        near[a, b] = near[b, a] = True
    assert (components(near) == components(np.bitwise_count(want[:, None] ^ want[None]) <= 2)).all()


def test_near_duplicate_documents(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, text), (2, text.replace(" ", "\n ")), (9, text.upper()), (7, None), (8, ""), (3, "other words here"), (3, "other words here"),
            (None, text), (None, "alone")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, fingerprint string, bits int")
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.component_id) for r in got if r.doc_id} == {(5, 2), (2, 2), (9, 2), (7, 7), (8, 7), (3, 3)}
    assert all(len(r.fingerprint) == 16 for r in got) and {r.fingerprint for r in got if r.doc_id == 7} == {"0" * 16}
    kept = simhash.keep_one_per_group(docs)
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "3", "3", "7", "None", "None"] and kept.columns == docs.columns
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("shard_rows", [10_000, 150])
def test_vector_links_equal_brute_force(spark, shard_rows):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(150, 16))
    data = centres[rng.integers(0, 150, 700)] + rng.normal(size=(700, 16)) * rng.choice([0.02, 0.08, 0.4], (700, 1))
    data[600:700] = centres[0] + rng.normal(size=(100, 16)) * 0.05  # a dense cloud
    data[50:60] = data[49]  # equal vectors
    label = [int(x) if x else None for x in rng.choice([0, 1, 1, 1, 2], 700)]
    rows = [(i, data[i].tolist(), label[i], 0) for i in range(700)]
    odd = [None, [], [0.0] * 16, [1.0] * 15 + [None], [float("nan")] * 16, [float("inf")] * 16, [1.0] * 15]
    rows += [(1000 + i, v, 1, 0) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, links int")
    got = {r.vec_id: r for r in vectors.near_duplicate_vectors(table, shard_rows=shard_rows).collect()}
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    key = np.array([x or -1 for x in label])
    near = (unit @ unit.T >= 0.98) & (key[:, None] == key) & (key >= 0)
    np.fill_diagonal(near, False)
    found = sum(got[i].n_links for i in range(700))
    assert 0.97 * near.sum() <= found <= near.sum()
    assert np.mean([got[i].component_id == c for i, c in enumerate(components(near))]) > 0.99
    for i in range(len(odd)):
        assert (got[1000 + i].n_links, got[1000 + i].component_id, got[1000 + i].kept) == (0, 1000 + i, True)
    assert len(got) == len(rows) and vectors.near_duplicate_vectors(table.limit(0)).count() == 0


def test_pipeline_stages_take_effect(spark, mid_root):
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(mid_root, "documents.parquet"))
    columns, left = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, mid_root)
        assert docs.columns == columns
        left.append(docs.count())
    assert left[0] > left[1] > left[2] > left[3] == left[4] > 0.7 * left[0]
    assert docs.where("text like '%[secret]%'").count() > 0
    packed = corpus_pipeline.run(spark, mid_root)
    assert packed.select("doc_id").distinct().count() == left[4]
