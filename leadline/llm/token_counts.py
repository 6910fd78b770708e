"""Token counts of texts, kept for every prefix.

A tokenizer that merges only inside words gives a prefix of whole words exactly as many
tokens as the prefix without its last word plus the tokens of that word. Adding them up
from left to right yields the count at every prefix in one pass. With that list stored
beside a document, questions such as "does it fit", "where must it be cut to fit" and "how
many tokens do its first n characters take" are look-ups; nothing is encoded again.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadline.llm.tokens import word_counter


def prefix_counts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens, prefixes) per row of ``docs``.

    For tokenizers that drop white space. ``prefixes`` holds two arrays with an entry for every
    prefix that ends with a word: ``ends``, its length in characters, and ``tokens``, its exact
    number of tokens.
    Words are what spaces and line feeds separate. A word of more than a hundred characters, such
    as a line of a script without spaces, and a text that contains a special string of the
    tokenizer have an entry for every piece within which the tokenizer merges. ``n_tokens``
    is the count of the whole text. Null and empty texts have no prefixes and 0 tokens.
    """
    @F.pandas_udf("ends array<int>, tokens array<int>")
    def counts(texts: pd.Series) -> pd.DataFrame:
        counter, nothing = word_counter(tokenizer_path), np.zeros(0, np.int32)
        ends, tokens = [], []
        for text in texts:
            own = counter.prefixes(text) if text else (nothing, nothing)
            ends.append(np.array(own[0], np.int32))
            tokens.append(np.cumsum(own[1], dtype=np.int32))
        return pd.DataFrame({"ends": ends, "tokens": tokens})

    return docs.select(F.col(id_col), F.octet_length(F.coalesce(text_col, F.lit(""))).cast("long").alias("n_bytes"),
                       counts(text_col).alias("prefixes")).select(
        id_col, "n_bytes", total_tokens("prefixes").alias("n_tokens"), "prefixes")


def _entry(prefixes: str, values: str, kept: Column) -> Column:
    """The value at the last of some leading prefixes, or 0 without any."""
    return F.coalesce(F.try_element_at(F.col(prefixes)[values], F.nullif(F.size(kept), F.lit(0))), F.lit(0))


def total_tokens(prefixes: str) -> Column:
    return _entry(prefixes, "tokens", F.col(prefixes)["tokens"]).cast("long")


def characters_within(prefixes: str, budget: int) -> Column:
    """Length of the longest kept prefix that takes at most ``budget`` tokens."""
    return _entry(prefixes, "ends", F.filter(F.col(prefixes)["tokens"], lambda n: n <= budget))


def tokens_of_first(prefixes: str, characters: int) -> Column:
    """Tokens of the longest kept prefix of at most ``characters`` characters."""
    return _entry(prefixes, "tokens", F.filter(F.col(prefixes)["ends"], lambda n: n <= characters)).cast("long")
