"""Language identification with a bidirectional gated recurrent network over bytes.

A text is read as UTF-8 bytes in windows of fixed length that together cover all of it.
One network reads each window forwards, another backwards; from both states every
position gets a probability per language, and the document's probabilities are the means
over all of its positions. The network is trained in numpy by backpropagation through
time, on windows drawn from all over the training texts.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 64
UNITS = 8
BATCH = 1024
STEPS = 500
TEXTS_PER_LANGUAGE = 400
UNKNOWN = "und"

Weights = dict[str, np.ndarray]


def windows_of(text: bytes) -> np.ndarray:
    """The windows of one text; the last one overlaps, and a short text is repeated to fill one."""
    data = np.frombuffer(text, np.uint8)
    if len(data) <= WINDOW:
        return np.resize(data, (1, WINDOW))
    full = data[:len(data) // WINDOW * WINDOW].reshape(-1, WINDOW)
    return full if len(full) * WINDOW == len(data) else np.vstack([full, data[-WINDOW:]])


def new_weights(languages: int, seed: int = 0) -> Weights:
    """Per direction: input weights by byte, recurrent weights and biases of the three gates."""
    rng = np.random.default_rng(seed)
    w = {"out": np.zeros((languages, 2 * UNITS + 1))}
    for d in "fb":
        w["in_" + d] = rng.normal(0, 0.3, (256, 3 * UNITS))
        w["re_" + d] = rng.normal(0, 0.3, (3 * UNITS, UNITS))
        w["bias_" + d] = np.zeros((UNITS, 1))
    return {k: v.astype(np.float32) for k, v in w.items()}


def run_direction(w: Weights, d: str, windows: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
    """States of one direction as (position, unit, window); with ``keep`` also what training needs.

    Gates: r and z by the logistic function, the new content by tanh(x + r * (U h + b)).
    """
    n, u = len(windows), UNITS
    states, tape = np.empty((WINDOW, u, n), np.float32), []
    h = np.zeros((u, n), np.float32)
    inputs, recurrent, bias = w["in_" + d], w["re_" + d], w["bias_" + d]
    columns = np.ascontiguousarray(windows.T)
    for t in range(WINDOW) if d == "f" else range(WINDOW - 1, -1, -1):
        x = inputs.take(columns[t], axis=0).T
        y = recurrent @ h
        gates = x[:2 * u] + y[:2 * u]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        r, z = gates[:u], gates[u:]
        candidate = y[2 * u:]
        candidate += bias
        inner = candidate.copy() if keep else None
        candidate *= r
        candidate += x[2 * u:]
        np.tanh(candidate, out=candidate)
        if keep:
            tape.append((t, h, r, z, inner, candidate))
        new = states[t]
        np.subtract(h, candidate, out=new)
        new *= z
        new += candidate
        h = new
    return states, tape


def position_probabilities(w: Weights, windows: np.ndarray) -> np.ndarray:
    """(position, language, window) probabilities."""
    score = np.matmul(w["out"][:, :UNITS], run_direction(w, "f", windows)[0])
    score += np.matmul(w["out"][:, UNITS:-1], run_direction(w, "b", windows)[0])
    score += w["out"][:, -1:]
    np.exp(score, out=score)
    score /= score.sum(axis=1, keepdims=True)
    return score


def gradients(w: Weights, windows: np.ndarray, target: np.ndarray) -> tuple[float, Weights]:
    """Loss per position and its gradient, by backpropagation through time."""
    runs = {d: run_direction(w, d, windows, keep=True) for d in "fb"}
    states = np.concatenate([runs["f"][0], runs["b"][0], np.ones((WINDOW, 1, len(windows)), np.float32)], axis=1)
    score = np.matmul(w["out"], states)
    score -= score.max(axis=1, keepdims=True)
    p = np.exp(score)
    p /= p.sum(axis=1, keepdims=True)
    rows, columns = target, np.arange(len(windows))
    loss = -np.log(p[:, rows, columns] + 1e-9).mean()
    p[:, rows, columns] -= 1
    p /= WINDOW * len(windows)
    grads = {"out": np.einsum("tln,tun->lu", p, states, optimize=True)}
    back = np.matmul(w["out"].T, p)
    for d, part in (("f", slice(0, UNITS)), ("b", slice(UNITS, 2 * UNITS))):
        g_in, g_re, g_bias = (np.zeros_like(w[k + d]) for k in ("in_", "re_", "bias_"))
        flow = np.zeros((UNITS, len(windows)), np.float32)
        for t, h, r, z, inner, candidate in reversed(runs[d][1]):
            flow = flow + back[t, part]
            g_c = flow * (1 - z) * (1 - candidate ** 2)
            g_r = g_c * inner * r * (1 - r)
            g_z = flow * (h - candidate) * z * (1 - z)
            into = np.concatenate([g_r, g_z, g_c * r])
            g_re += into @ h.T
            g_bias += (g_c * r).sum(axis=1, keepdims=True)
            seen = np.concatenate([g_r, g_z, g_c])
            byte = np.zeros((len(windows), 256), np.float32)
            byte[columns, windows[:, t]] = 1
            g_in += (seen @ byte).T
            flow = flow * z + w["re_" + d].T @ into
        grads |= {"in_" + d: g_in, "re_" + d: g_re, "bias_" + d: g_bias}
    return float(loss), grads


def fit(texts: Sequence[bytes], target: np.ndarray, languages: int, steps: int = STEPS, seed: int = 0) -> Weights:
    """Trains with Adam on random windows; every language is drawn equally often."""
    rng, w = np.random.default_rng(seed), new_weights(languages, seed)
    by_language = [np.vstack([windows_of(t) for t, k in zip(texts, target) if k == j]) for j in range(languages)]
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    per_language = max(1, 256 // languages)
    truth = np.repeat(np.arange(languages), per_language)
    for step in range(1, steps + 1):
        batch = np.vstack([x[rng.integers(0, len(x), per_language)] for x in by_language])
        _, grads = gradients(w, batch, truth)
        size = np.sqrt(sum(float((g ** 2).sum()) for g in grads.values()))
        rate = 0.02 * (1 - step / (steps + 1)) * np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step)
        for k, g in grads.items():
            g = g / max(1.0, size)
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            w[k] = (w[k] - rate * mean[k] / (np.sqrt(square[k]) + 1e-6)).astype(np.float32)
    return w


def document_probabilities(w: Weights, texts: Sequence[bytes]) -> np.ndarray:
    """One row of pooled probabilities per text; texts must not be empty."""
    pooled, weight = np.zeros((len(texts), len(w["out"]))), np.zeros(len(texts))
    pending, owner, held = [], [], 0

    def flush() -> None:
        windows, who = np.vstack(pending), np.concatenate(owner)
        for i in range(0, len(windows), BATCH):
            p = position_probabilities(w, windows[i:i + BATCH]).sum(axis=0)
            for k, row in enumerate(p):
                pooled[:, k] += np.bincount(who[i:i + BATCH], row, len(texts))
        weight[:] += np.bincount(who, minlength=len(texts))

    for i, text in enumerate(texts):
        own = windows_of(text)
        pending.append(own)
        owner.append(np.full(len(own), i))
        held += len(own)
        if held >= 16 * BATCH:
            flush()
            pending, owner, held = [], [], 0
    if pending:
        flush()
    return pooled / (weight * WINDOW)[:, None]


def train(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE, text_col: str = "text",
          lang_col: str = "lang", id_col: str = "doc_id") -> tuple[list[str], Weights]:
    """(languages, weights), from at most ``per_language`` texts of each language.

    The texts are picked by a hash of their id, in one pass for all languages. Rows without text or language are not used.
    """
    usable = docs.where(F.col(text_col).rlike(r"\p{L}") & F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("language"), F.col(text_col).alias("body"),
        F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(1 << 30)).alias("draw"))
    counts = {r["language"]: r["count"] for r in usable.groupBy("language").count().collect()}
    languages = sorted(counts)
    if not languages:
        return [], {}
    # A few more than needed of every language pass the filter, so the texts that are sorted are bounded too.
    most = {language: int(min(1.0, 1.5 * per_language / n) * (1 << 30)) for language, n in counts.items()}
    limits = F.create_map(*[F.lit(x) for pair in most.items() for x in pair])
    place = F.row_number().over(Window.partitionBy("language").orderBy("draw", "body"))
    rows = (usable.where(F.col("draw") <= limits[F.col("language")]).withColumn("place", place)
            .where(F.col("place") <= per_language).orderBy("language", "place").select("language", "body").collect())
    texts = [r["body"].encode("utf-8", "surrogatepass") for r in rows]
    return languages, fit(texts, np.array([languages.index(r["language"]) for r in rows]), len(languages))


def predict(docs: DataFrame, languages: list[str], weights: Weights, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``language`` of (lang, score).

    A null text, a text without letters, and any text when no language was learned get
    ``und`` with score 0. Ties go to the language first in alphabetical order.
    """
    @F.pandas_udf("lang string, score double")
    def language(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"lang": UNKNOWN, "score": np.zeros(len(texts))})
        known = [i for i, t in enumerate(texts) if t and languages and any(map(str.isalpha, t))]
        if known:
            p = document_probabilities(weights, [texts.iloc[i].encode("utf-8", "surrogatepass") for i in known])
            best = p.argmax(axis=1)
            out["lang"] = out["lang"].astype(object)
            out.iloc[known, 0] = [languages[k] for k in best]
            out.iloc[known, 1] = np.clip(p[np.arange(len(p)), best], 0, 1)
        return out

    return docs.withColumn("language", language(text_col))

