"""The best documents for each query by the words they share, found with NRA.

Every word of a query has a list of the documents that hold it, sorted by how much the
word adds to their score. The lists are read from the top, in parallel and without random
access (No Random Access, Fagin et al.). A document's score is at least the sum of what was
read for it, and at most that plus the next entry of every list it was not seen in.
Reading goes on until no other document can reach the best ``k`` and the scores of all
that can are known exactly, so ties are settled too.

A task holds the lists of a block of documents. It searches block after block and only
keeps the best ``k`` documents per query; the best of all tasks are then chosen by Spark.
How much a word tells and how long documents are is counted over the whole corpus first.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadline.sources.checkpoints import ScratchTables

#: Bytes of a text that belong to no word become spaces and A-Z become a-z; all other bytes stay, so that other letters do.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: Postings that a task searches at once, 12 bytes each, and query words that one pass over the texts looks for.
BLOCK_POSTINGS = 2_000_000
MOST_WORDS = 2_000_000
FIRST_READ = 256


def words(text: bytes) -> list[bytes]:
    return text.translate(FOLDED).split()


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], size: int, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """(documents, scores) of the best ``k`` of ``size`` documents, and of all that tie with the last.

    A list is (documents, what the word adds, falling). Only scores of at least ``least``
    are asked for.
    """
    low = np.zeros(size, np.int64)
    seen = np.zeros((len(lists), size), bool)
    depth, step = 0, FIRST_READ
    while True:
        for i, (docs, adds) in enumerate(lists):
            part = docs[depth:depth + step]
            low[part] += adds[depth:depth + step]
            seen[i, part] = True
        depth, step = depth + step, 2 * step
        heads = np.array([adds[depth] if depth < len(adds) else 0 for _, adds in lists], np.int64)
        bar = max(least, 1, int(np.partition(low, size - k)[size - k]) if size > k else 0)
        if heads.sum() >= bar:
            continue
        # No unseen document can reach the bar any more. Who of the seen ones can?
        able = np.flatnonzero(low + heads.sum() >= bar)
        open_lists = np.flatnonzero(heads)
        missing = heads[open_lists] @ ~seen[np.ix_(open_lists, able)] if len(open_lists) else np.zeros(len(able), np.int64)
        able, missing = able[low[able] + missing >= bar], missing[low[able] + missing >= bar]
        if not missing.any():
            return able, low[able]


class Searcher:
    """Searches blocks of documents and keeps the best ``k`` per query."""

    def __init__(self, queries: dict[int, np.ndarray], weights: np.ndarray, k: int):
        self.queries, self.weights, self.k = queries, weights, k
        self.best: dict[int, list[tuple[int, int]]] = {}

    def search(self, ids: np.ndarray, docs: np.ndarray, terms: np.ndarray, shares: np.ndarray) -> None:
        """Postings are (position of the document in ``ids``, word, share of the word's weight)."""
        order = np.lexsort((-shares, terms))
        docs, terms, shares = docs[order], terms[order], shares[order]
        ends = np.searchsorted(terms, np.arange(len(self.weights) + 1))
        for query, own in self.queries.items():
            lists = [(docs[ends[t]:ends[t + 1]], shares[ends[t]:ends[t + 1]] * self.weights[t]) for t in own if ends[t] < ends[t + 1]]
            if not lists:
                continue
            best = self.best.get(query, [])
            found, scores = best_documents(lists, len(ids), self.k, -best[-1][0] if len(best) == self.k else 0)
            self.best[query] = sorted([*best, *zip((-scores).tolist(), ids[found].tolist())])[:self.k]


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
                   query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """(query id, rank, id, score): the ``k`` documents with the highest scores above 0 per query.

    Words are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z are
    lower-cased. With N documents that have words, L words in all, n in a document, and a word
    being in df documents and tf times in this one, the word adds
    ``w * (10**9*tf // (1000*tf + 20*m))`` where ``w = floor(1000*ln((2*N+2)/(2*df+1)))`` and
    ``m = 50 + 50*n*N // L``. Equal scores are ranked by id. Null and empty texts have no words;
    queries without any match have no rows; rows of ``queries`` with the same id are one query,
    and those without an id are left out. Ids of documents are integers.

    The queries are held by every task, in as many blocks as their words need; each block reads
    the texts once.
    """
    scratch = ScratchTables(docs.sparkSession, "ranking")
    asked = queries.where(F.col(query_id_col).isNotNull()).select(
        F.col(query_id_col).alias("query"), F.coalesce(query_text_col, F.lit("")).cast("binary").alias("text"))
    blocks = math.ceil((asked.agg(F.sum(F.length("text") / 2)).first()[0] or 0) / MOST_WORDS)
    kind = queries.schema[query_id_col].dataType.simpleString()
    parts = [_rank(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")),
                   asked.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == b), k, kind, scratch) for b in range(blocks)]
    schema = f"query {kind}, rank int, id {docs.schema[id_col].dataType.simpleString()}, score long"
    ranked = docs.sparkSession.createDataFrame([], schema)
    for part in parts:
        ranked = ranked.unionByName(part)
    return ranked.withColumnsRenamed({"query": query_id_col, "id": id_col})


def _rank(docs: DataFrame, queries: DataFrame, k: int, kind: str, scratch: ScratchTables) -> DataFrame:
    own: dict = {}
    for row in queries.toLocalIterator():
        own.setdefault(row["query"], set()).update(words(bytes(row["text"])))
    names = list(own)
    number = {w: i for i, w in enumerate(sorted(set().union(*own.values())))}
    known = docs.sparkSession.sparkContext.broadcast(number)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value
        for batch in batches:
            ids, sizes, terms, times = [], [], [], []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = words(text) if text else []
                if found:
                    hits = [(number[w], n) for w, n in Counter(found).items() if w in number]
                    ids.append(key), sizes.append(len(found))
                    terms.append([t for t, _ in hits]), times.append([n for _, n in hits])
            lists = pa.list_(pa.int32())
            yield pa.record_batch([pa.array(ids, batch.schema.field(0).type), pa.array(sizes, pa.int64()),
                                   pa.array(terms, lists), pa.array(times, lists)], ["id", "n", "terms", "times"])

    id_kind = docs.schema["id"].dataType.simpleString()
    counted = scratch.write(docs.mapInArrow(count, f"id {id_kind}, n long, terms array<int>, times array<int>"), "words")
    n_docs, n_words = counted.agg(F.count(F.lit(1)), F.sum("n")).first()
    weights = np.zeros(len(number), np.int64)
    for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    searched = docs.sparkSession.sparkContext.broadcast(
        ({i: np.array([number[w] for w in own[name]]) for i, name in enumerate(names)}, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher, waiting, postings = Searcher(*searched.value, k), [], 0
        for batch in batches:
            waiting.append(batch)
            postings += len(batch.column(2).flatten())
            if postings >= BLOCK_POSTINGS:
                searcher.search(*_postings(waiting, n_docs, n_words))
                waiting, postings = [], 0
        if postings:
            searcher.search(*_postings(waiting, n_docs, n_words))
        rows = [(query, doc, -score) for query, best in searcher.best.items() for score, doc in best]
        queries, ids, scores = zip(*rows) if rows else ((), (), ())
        yield pa.record_batch([pa.array(queries, pa.int32()), pa.array(ids, pa.int64()), pa.array(scores, pa.int64())],
                              ["number", "id", "score"])

    found = counted.mapInArrow(search, "number int, id long, score long")
    rank = F.row_number().over(Window.partitionBy("number").orderBy(F.col("score").desc(), "id"))
    named = docs.sparkSession.createDataFrame(list(enumerate(names)), f"number int, query {kind}")
    return (found.withColumn("rank", rank).where(F.col("rank") <= k).join(F.broadcast(named), "number")
            .select("query", "rank", F.col("id").cast(id_kind).alias("id"), "score"))


def _postings(batches: list[pa.RecordBatch], n_docs: int, n_words: int) -> tuple[np.ndarray, ...]:
    """The postings of some documents, each with its share of the word's weight in millionths."""
    table = pa.Table.from_batches(batches).combine_chunks()
    ids, sizes = (table.column(c).to_numpy() for c in ("id", "n"))
    terms, times = (table.column(c).combine_chunks() for c in ("terms", "times"))
    docs = np.repeat(np.arange(len(ids), dtype=np.int32), terms.value_lengths().to_numpy())
    terms, tf = terms.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
    length = np.array([50 + 50 * n * n_docs // n_words for n in sizes.tolist()], np.int64)
    return ids, docs, terms, 1_000_000_000 * tf // (1000 * tf + 20 * length[docs])
