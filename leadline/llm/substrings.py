"""Passages that repeat across documents, by content-defined chunking.

A gear rolling hash runs over the text and a chunk ends wherever the hash of the last few
characters meets a fixed condition. Chunk borders thus depend on the text around them
alone: an insertion moves the text behind it but not its borders, and equal passages fall
into equal chunks wherever they stand. Chunks are compared by digest. Short chunks repeat
by chance, so only runs of adjacent repeated chunks of a minimum length count. A common
passage also reaches into the chunks on both sides of its run, which are not equal as a
whole; a shorter run counts too if together with them it has room for a long passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadline.sources.checkpoints import ScratchTables

#: The hash covers this many characters, and one position in this many ends a chunk.
HASHED_CHARACTERS = 16
MEAN_CHUNK = 32
LEAST_CHARACTERS = 100
#: A run of at least the first number of characters counts if it and its neighbours have the second.
SHORT_RUN, LONG_PASSAGE = 25, 280
GEAR = np.random.default_rng(20).integers(0, 1 << 32, 1 << 12, dtype=np.uint32)


def chunk_ends(text: str) -> np.ndarray:
    """Ends of the chunks of a text, in characters; the last one is the text's length."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    rolled, span = GEAR[points % len(GEAR)], 1
    while span < HASHED_CHARACTERS:
        longer = rolled.copy()
        longer[span:] += rolled[:-span] << np.uint32(span)
        rolled, span = longer, 2 * span
    # The top bits depend on every hashed character, the bits below on fewer.
    ends = np.flatnonzero(rolled >> np.uint32(16) < (1 << 16) // MEAN_CHUNK) + 1
    return ends if len(ends) and ends[-1] == len(points) else np.append(ends, len(points))


def chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, start, length, before, after, digest) of every chunk of every text, in characters.

    ``before`` and ``after`` are the lengths of the neighbouring chunks.
    """
    digest = xxhash.xxh3_64_intdigest

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), 1000):
                ids, starts, lengths, before, after, digests = [], [], [], [], [], []
                for key, text in zip(batch["id"][low:low + 1000], batch["body"][low:low + 1000]):
                    ends = chunk_ends(text).tolist()
                    begins = [0, *ends[:-1]]
                    ids += [key] * len(ends)
                    starts += begins
                    own = [j - i for i, j in zip(begins, ends)]
                    lengths += own
                    before += [0, *own[:-1]]
                    after += [*own[1:], 0]
                    digests += [digest(text[i:j].encode("utf-8", "surrogatepass")) for i, j in zip(begins, ends)]
                yield pd.DataFrame({"id": ids, "start": np.array(starts, np.int32), "length": np.array(lengths, np.int32),
                                    "before": np.array(before, np.int32), "after": np.array(after, np.int32),
                                    "digest": np.array(digests, np.uint64).view(np.int64)})

    kind = docs.schema[id_col].dataType.simpleString()
    usable = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body")).where("id is not null and body != ''")
    return usable.mapInPandas(cut, f"id {kind}, start int, length int, before int, after int, digest long")


def repeated_passages(docs: DataFrame, least: int = LEAST_CHARACTERS, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """(id, start, end, first_id, copied) per passage that also stands in another document.

    Positions count characters, the end is exclusive. ``first_id`` is the smallest id that
    shares a chunk of the passage. ``copied`` tells whether every chunk of it stands in a
    document of smaller id, so that removing all copied passages leaves one copy of each. Passages shorter than
    ``least`` characters are not reported, unless the text around them that may be common as well makes up for it. A passage of which at least ``least`` characters are copied and others
    are not is reported in parts, of which those not copied may be shorter. Rows without id or text have no passages; rows
    that repeat an id count as one document, and repeats within a document do not count.
    """
    tables = ScratchTables(docs.sparkSession, "substrings")
    every = tables.write(chunks(docs, id_col, text_col), "chunks")
    shared = tables.write(every.groupBy("digest").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
                          .where("first_id < last_id").select("digest", "first_id"), "shared")
    found = tables.write(every.join(shared, "digest").select("id", "start", (F.col("start") + F.col("length")).alias("end"),
                                                             "before", "after", "first_id"), "repeated")
    tables.drop(every, shared)
    in_order = Window.partitionBy("id").orderBy("start", "end")
    before = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    runs = (found.withColumn("opens", (F.coalesce(before, F.lit(-1)) < F.col("start")).cast("int"))
            .withColumn("run", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0))))
    whole = Window.partitionBy("id", "run")
    size = F.max("end").over(whole) - F.min("start").over(whole)
    room = F.max(F.col("end") + F.col("after")).over(whole) - F.min(F.col("start") - F.col("before")).over(whole)
    runs = (runs.withColumns({"size": size, "room": room})
            .where((F.col("size") >= least) | (F.col("size") >= SHORT_RUN) & (F.col("room") >= LONG_PASSAGE)))
    parts = _parts(runs.withColumn("copied", F.col("first_id") < F.col("id")))
    # Short chunks repeat by chance, so a short copied part belongs to what is around it.
    parts = _parts(parts.withColumn("copied", F.col("copied") & (F.col("end") - F.col("start") >= F.least("size", F.lit(least)))))
    return parts.select(F.col("id").alias(id_col), "start", "end", "first_id", "copied")


def _parts(rows: DataFrame) -> DataFrame:
    """Neighbouring rows of a run with the same ``copied`` as one row."""
    in_order = Window.partitionBy("id", "run").orderBy("start", "end")
    turns = F.coalesce(F.lag("copied").over(in_order) != F.col("copied"), F.lit(False)).cast("int")
    return (rows.withColumn("turns", turns).withColumn("part", F.sum("turns").over(in_order))
            .groupBy("id", "run", "size", "part", "copied")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("first_id").alias("first_id"))
            .drop("part"))


def remove_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the copied passages cut out of their texts; all rows and columns stay."""
    cuts = (passages.where("copied").groupBy(F.col(id_col).alias("cut_id"))
            .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts")))

    @F.pandas_udf("string")
    def without(texts: pd.Series, cut_lists: pd.Series) -> pd.Series:
        def rest(text: str | None, spans) -> str | None:
            if text is None or spans is None:
                return text
            edges = [0, *(x for s in spans for x in (s["start"], s["end"])), len(text)]
            return "".join(text[i:j] for i, j in zip(edges[::2], edges[1::2]))
        return pd.Series([rest(t, c) for t, c in zip(texts, cut_lists)], dtype=object)

    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("cut_id"), F.col(text_col).alias("body"))
    joined = rows.join(cuts, "cut_id", "left").select("row", without("body", "cuts").alias("body"))
    return joined.select(*[F.col("body").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])
