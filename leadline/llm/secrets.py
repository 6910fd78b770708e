"""Secrets in texts: known credential shapes plus strings of high entropy.

Three credential shapes are matched by pattern. Besides them, every long run of key-like
characters is a candidate: a window slides over it, the counts of its characters are
kept up by adding one and removing one, and the window's Shannon entropy is compared
with the threshold of the run's character class. Random hex digits carry less entropy
per character than random base64, so each class has its own threshold. Strings on
the allow list, such as UUIDs, are random-looking but no secrets: they are cut out of a
candidate and what is left is searched. So are words and numbers joined by hyphens,
slashes or capitals, as in links, paths and identifiers, whose letters vary as much as
those of keys. Neither touches the known shapes.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_KEY = re.compile(r"[0-9a-f]{24,}")
BASE_KINDS = ("assign", "access", "hex")
LEAST_VALUE = 6

WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{%d,}" % WINDOW)
#: Character classes from narrow to wide, each with the bits per character that a window of random ones exceeds.
CLASSES = (
    ("random_hex", re.compile(r"[0-9a-f]+|[0-9A-F]+"), 2.9),
    ("random_alnum", re.compile(r"[A-Za-z0-9]+"), 3.7),
    ("random_base64", re.compile(r".+"), 3.8),
)
KINDS = (*BASE_KINDS, *(name for name, _, _ in CLASSES))
#: Strings that look random but are no secrets: UUIDs, documentation keys, and spelled-out alphabets.
ALLOWED = (
    r"(?<![0-9A-Za-z])[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![0-9A-Za-z])",
    r"wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY",
    r"EXAMPLE|example|x{4,}|X{4,}",
    r"abcdefghij(klmnopqrstuvwxyz)?|ABCDEFGHIJ(KLMNOPQRSTUVWXYZ)?|0123456789",
)
#: Words and numbers written together, and sequences of them; keys change between letters and digits too often to match.
JOINED_WORDS = r"(?:(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+|[0-9]++)++|[A-Za-z0-9]{1,2}+)(?![A-Za-z0-9])"
PLAIN = re.compile(rf"(?<![A-Za-z0-9]){JOINED_WORDS}(?:[-_/+]++{JOINED_WORDS})*+")
LEAST_PLAIN = 12

Span = tuple[int, int, str]


def known_shapes(text: str) -> list[Span]:
    """(start, end, kind) of the credential shapes, leftmost and non-overlapping per kind."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGNMENT.finditer(text) if len(m[2]) >= LEAST_VALUE]
    found += [(m.start(), m.end(), "access") for m in ACCESS_KEY.finditer(text)]
    return found + [(m.start(), m.end(), "hex") for m in HEX_KEY.finditer(text)]


def high_entropy_ranges(run: str, threshold: float, window: int = WINDOW) -> list[tuple[int, int]]:
    """Merged ranges of ``run`` covered by windows of at least ``threshold`` bits per character."""
    weight = [0.0] + [n * math.log2(n) for n in range(1, window + 1)]
    counts = Counter(run[:window])
    total = sum(weight[n] for n in counts.values())
    limit = (math.log2(window) - threshold) * window
    ranges: list[tuple[int, int]] = []
    for start in range(len(run) - window + 1):
        if start:
            gone, come = run[start - 1], run[start + window - 1]
            total += weight[counts[gone] - 1] - weight[counts[gone]]
            counts[gone] -= 1
            total += weight[counts[come] + 1] - weight[counts[come]]
            counts[come] += 1
        if total <= limit + 1e-9:
            if ranges and start <= ranges[-1][1]:
                ranges[-1] = (ranges[-1][0], start + window)
            else:
                ranges.append((start, start + window))
    return ranges


def harmless(run: str, allowed: re.Pattern) -> list[tuple[int, int]]:
    """Merged ranges of a run that are on the allow list or made of plain words."""
    spans = [a.span() for a in allowed.finditer(run)]
    spans += [p.span() for p in PLAIN.finditer(run) if p.end() - p.start() >= LEAST_PLAIN]
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def random_strings(text: str, allowed: re.Pattern) -> list[Span]:
    """(start, end, kind) of high-entropy strings that mix digits and letters."""
    found = []
    for m in CANDIDATE.finditer(text):
        if not (re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0])):
            continue
        edges = [0, *(x for span in harmless(m[0], allowed) for x in span), len(m[0])]
        for low, high in zip(edges[::2], edges[1::2]):
            run, start = m[0][low:high], m.start() + low
            if len(run) < WINDOW or not (re.search("[0-9]", run) and re.search("[A-Za-z]", run)):
                continue
            kind, _, threshold = next(c for c in CLASSES if c[1].fullmatch(run))
            found += [(start + i, start + j, kind) for i, j in high_entropy_ranges(run, threshold)]
    return found


def secret_spans(text: str | None, allowed: re.Pattern) -> list[Span]:
    """All spans of one text by start, then kind; a random string inside a known shape is not repeated."""
    base = sorted(known_shapes(text or ""))
    starts, reach = [b[0] for b in base], list(accumulate((b[1] for b in base), max))
    extra = []
    for span in random_strings(text or "", allowed):
        before = bisect_right(starts, span[0])
        if not before or reach[before - 1] < span[1]:
            extra.append(span)
    return sorted(base + extra, key=lambda s: (s[0], KINDS.index(s[2])))


def _allow(patterns: Sequence[str]) -> re.Pattern:
    return re.compile("|".join(f"(?:{p})" for p in patterns) or r"(?!)", re.S)


def find_secrets(docs: DataFrame, allowed: Sequence[str] = ALLOWED, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, spans) per row, ``spans`` being an array of (start, end, kind).

    Positions count code points, the end is exclusive. Null and empty texts have no spans;
    repeated rows are each returned.
    """
    pattern = _allow(allowed)

    @F.pandas_udf("array<struct<start:int,end:int,kind:string>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"start": i, "end": j, "kind": k} for i, j, k in secret_spans(t, pattern)] for t in texts])

    return docs.select(F.col(id_col), spans(text_col).alias("spans"))


def redact_secrets(docs: DataFrame, allowed: Sequence[str] = ALLOWED, mask: str = "[secret]",
                   text_col: str = "text") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mask``; all rows and columns stay."""
    pattern = _allow(allowed)

    def clean(text: str | None) -> str | None:
        done, parts = 0, []
        for start, end, _ in secret_spans(text, pattern):
            if start >= done:
                parts += [text[done:start], mask]
            done = max(done, end)
        return text if not parts else "".join(parts) + text[done:]

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return pd.Series([clean(t) for t in texts], dtype=object)

    return docs.withColumn(text_col, redacted(text_col))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def spans_of_kind(spans: str, kind: str) -> Column:
    """How many of the spans have the kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
