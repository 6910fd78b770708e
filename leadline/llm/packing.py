"""Packing documents into training sequences without padding or mixing documents.

Every document is cut into pieces whose lengths are powers of two: as many of the longest
sequence as fit, then one piece per set bit of the rest, longest first. Each piece is a
sequence of its own. Training batches are drawn from buckets of equal length, so no
sequence needs padding and attention never crosses from one document into another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.llm.tokens import byte_encoding, token_ids

LONGEST = 2048
END_OF_DOCUMENT = 1


def piece_lengths(n: int, longest: int = LONGEST) -> list[int]:
    """Power-of-two lengths that add up to ``n``, longest first; ``longest`` is a power of two."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(longest.bit_length() - 2, -1, -1) if rest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer_path: str, longest: int = LONGEST, end_id: int = END_OF_DOCUMENT,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: (id, start, length, doc_tokens, ids), ``ids`` being little-endian 32-bit.

    A document's tokens are its text's ids and ``end_id``; a null text counts as empty, so
    every row of ``docs`` yields at least one piece. ``start`` counts the document's ids
    before the piece. The file at ``tokenizer_path`` must exist on every executor.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = byte_encoding(tokenizer_path)
        for batch in batches:
            for low in range(0, len(batch), 500):
                rows = []
                for key, text in zip(batch["id"][low:low + 500], batch["body"][low:low + 500]):
                    ids, start = token_ids(encoding, text or "") + end, 0
                    for length in piece_lengths(len(ids) // 4, longest):
                        rows.append((key, start, length, len(ids) // 4, ids[4 * start:4 * (start + length)]))
                        start += length
                yield pd.DataFrame(rows, columns=["id", "start", "length", "doc_tokens", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    keyed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    packed = keyed.mapInPandas(cut, f"id {kind}, start long, length long, doc_tokens long, ids binary")
    return packed.withColumnRenamed("id", id_col)


def number_sequences(pieces: DataFrame) -> DataFrame:
    """Adds ``sequence_id``; each piece is a sequence of its own and starts at ``offset`` 0.

    Every partition holds its sequences in buckets of equal length, longest first, so that
    batches read from it need no padding.
    """
    return pieces.sortWithinPartitions(F.col("length").desc()).withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Writes the sequences below ``path``, one folder per length, for batches of equal length."""
    pieces.write.partitionBy("length").parquet(path)
