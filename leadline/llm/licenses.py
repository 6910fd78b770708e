"""License statements in texts: fixed phrases, and notices found by exact set similarity.

Phrases are word sequences that must stand in the text as they are. Notices are longer
and vary, so a block of text counts as a notice when it contains at least a given share
of the notice's distinct words. All such blocks are found without comparing every block:

* The words of all notices are ordered from rare to frequent over the whole corpus. A
  block that holds the required share must hold one of the notice's first few words
  (prefix filter), so only blocks around those rare words are looked at.
* A block must have enough distinct notice words (length filter).
* Walking both word lists in that order, a pair is given up once the words left cannot
  reach the required number (positional filter).

Blocks are twice as long as their notice and overlap by half, so any passage of the
notice's length lies wholly inside one.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrase and label.
PHRASES = (
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
)
#: Label and wording of common license notices, and a name that must stand in it word for word.
NOTICES = (
    ("mit", "Released under the MIT license", "MIT license"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("apache-2", "Licensed under the Apache License, Version 2.0", "Apache License, Version 2"),
    ("gpl-3", "Licensed under the GNU General Public License, version 3", "GNU General Public License, version 3"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
     "GNU Lesser General Public License"),
    ("agpl", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
     "GNU Affero General Public License"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
            "to this work"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial International License",
     "NonCommercial"),
    ("all-rights-reserved", "All rights reserved"),
)
LEAST_SHARE = 0.8

#: Lower-cases A-Z and turns every ASCII character that is no digit or letter into a space.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


def phrase_places(words: list[bytes], phrases: Sequence[tuple[list[bytes], str]]) -> list[tuple[int, str]]:
    """(first word, label) of every place where a phrase's words stand consecutively."""
    line, found = b" " + b" ".join(words) + b" ", []
    for phrase, label in phrases:
        wanted = b" " + b" ".join(phrase) + b" "
        at = line.find(wanted)
        while at >= 0:
            found.append((line.count(b" ", 0, at), label))
            at = line.find(wanted, at + 1)
    return sorted(found)


class NoticeIndex:
    """Prefix index over notices, given how often each of their words occurs in the corpus."""

    def __init__(self, notices: Iterable[tuple[str, ...]], frequency: dict[bytes, int], share: float):
        self.labels, self.lengths, self.order, self.needed, self.names = [], [], [], [], []
        self.prefix: dict[bytes, list[int]] = {}
        listed = [(label, words_of(text), words_of(" ".join(names))) for label, text, *names in notices]
        self.rank = {w: i for i, w in enumerate(sorted(
            {w for _, words, _ in listed for w in words}, key=lambda w: (frequency.get(w, 0), w)))}
        for k, (label, words, names) in enumerate(listed):
            ordered = sorted({self.rank[w] for w in words})
            needed = math.ceil(share * len(ordered) - 1e-9)
            self.labels.append(label)
            self.lengths.append(len(words))
            self.order.append(ordered)
            self.needed.append(needed)
            self.names.append(b" ".join([b"", *names, b""]))
            for w in set(words):
                if self.rank[w] in ordered[:len(ordered) - needed + 1]:
                    self.prefix.setdefault(w, []).append(k)

    def overlap(self, block: list[int], k: int) -> int:
        """Common words of an ordered block and notice ``k``, or 0 once ``needed`` is out of reach."""
        notice, needed, i, j, common = self.order[k], self.needed[k], 0, 0, 0
        while i < len(block) and j < len(notice):
            if common + min(len(block) - i, len(notice) - j) < needed:
                return 0
            if block[i] == notice[j]:
                common, i, j = common + 1, i + 1, j + 1
            elif block[i] < notice[j]:
                i += 1
            else:
                j += 1
        return common if common >= needed else 0

    def matches(self, words: list[bytes]) -> list[tuple[str, float]]:
        """(label, share of the notice's words) of every block and notice that reach the needed share."""
        if not self.prefix.keys() & set(words):
            return []
        blocks = {(k, b) for at, w in enumerate(words) if w in self.prefix for k in self.prefix[w]
                  for b in (at // self.lengths[k] - 1, at // self.lengths[k]) if b >= 0}
        found = []
        for k, b in blocks:
            start = b * self.lengths[k]
            own = words[start:start + 2 * self.lengths[k]]
            block = sorted({self.rank[w] for w in own if w in self.rank})
            if (len(block) >= self.needed[k] and self.names[k] in b" ".join([b"", *own, b""])
                    and (common := self.overlap(block, k))):
                found.append((self.labels[k], common / len(self.order[k])))
        return found


def word_frequency(docs: DataFrame, wanted: set[bytes], text_col: str = "text") -> dict[bytes, int]:
    """In how many documents each wanted word occurs; the result is no larger than ``wanted``."""
    @F.pandas_udf("array<string>")
    def present(texts: pd.Series) -> pd.Series:
        return pd.Series([[w.decode("utf-8", "replace") for w in wanted & set(words_of(t))] for t in texts])

    rows = docs.select(F.explode(present(text_col)).alias("word")).groupBy("word").count().collect()
    return {r["word"].encode(): r["count"] for r in rows}


def find_licenses(docs: DataFrame, phrases: Sequence[tuple[str, str]] = PHRASES,
                  notices: Sequence[tuple[str, ...]] = NOTICES, share: float = LEAST_SHARE,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License statements per row of ``docs``.

    Returns the id, ``n_words``, ``n_base`` (places of all phrases), ``first_word`` and
    ``last_word`` (their smallest and largest position, null without any), ``base_labels``
    (of the phrases), ``labels`` (also of the notices; both distinct, sorted and
    comma-joined) and ``score``, the largest share of a notice found. A null or empty text
    has no words, no labels and score 0. Notices and phrases travel to every task, so they
    must be few; a notice may have a name without which it does not count; the texts may be of any number and length.
    """
    wanted = {w for _, text, *_ in notices for w in words_of(text)}
    index = NoticeIndex(notices, word_frequency(docs, wanted, text_col), share)
    split = [(words_of(p), label) for p, label in phrases]

    def scan(text: str | None) -> tuple:
        words = words_of(text)
        places, similar = phrase_places(words, split), index.matches(words)
        base = {label for _, label in places}
        return (len(words), len(places), places[0][0] if places else None, places[-1][0] if places else None,
                ",".join(sorted(base)), ",".join(sorted(base | {label for label, _ in similar})),
                max((s for _, s in similar), default=0.0))

    columns = {"n_words": "long", "n_base": "long", "first_word": "long", "last_word": "long",
               "base_labels": "string", "labels": "string", "score": "double"}

    @F.pandas_udf(", ".join(f"{k} {v}" for k, v in columns.items()))
    def statements(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([scan(t) for t in texts], columns=list(columns))
        return found.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.select(F.col(id_col), statements(text_col).alias("found")).select(id_col, "found.*")
