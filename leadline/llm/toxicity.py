"""Toxic documents, found by a chain of linear classifiers.

The categories are predicted one after the other. Each model is a logistic regression on
the presence of telling words and word stems, plus the probabilities of all earlier categories. While
training, those earlier probabilities come from models that have not seen the document
(out-of-fold predictions), so a later model learns how far it can trust them.

The categories are columns of people's judgements (0 or 1), listed in the order of the chain;
the last one decides. A document may lack a judgement of an earlier category; it is then
left out of that category's model only.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadline.sources.checkpoints import ScratchTables, materialize

CATEGORIES = ("toxic",)
#: The chain for labels that also tell whether a text is of good quality: insults in junk read differently.
QUALITY_FIRST = ("quality", "toxic")
MOST_LABELLED = 6_000
MOST_CANDIDATES = 2_000
MOST_FEATURES = 200
STEM_LETTERS = (4, 5, 6)
FOLDS = 3
PENALTY = 0.2
#: A feature below this would arise by chance once in a thousand.
LEAST_CHI_SQUARE = 10.8
WORD = re.compile(r"\w+")


def features_of(text: str | None) -> set[str]:
    """The distinct words of a text, and their stems: first letters that inflected forms share."""
    words = set(WORD.findall((text or "").lower()))
    return words.union(w[:n] + "*" for w in words for n in STEM_LETTERS if len(w) > n)


@dataclass
class Link:
    """One model of the chain: weights of features, then of earlier categories, then the bias."""

    features: dict[str, int]
    weights: np.ndarray

    def score(self, texts: list[set[str]], earlier: np.ndarray) -> np.ndarray:
        n = len(self.features)
        heard = np.array([self.weights[[self.features[w] for w in t & self.features.keys()]].sum() for t in texts])
        return logistic(heard + earlier @ self.weights[n:-1] + self.weights[-1])


def logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


class Presence:
    """Which text has which feature, as index pairs; features of fewer than three texts are left out."""

    def __init__(self, texts: list[set[str]]):
        seen = Counter(w for t in texts for w in t)
        self.names = sorted(w for w, n in seen.items() if n >= 3)
        place = {w: i for i, w in enumerate(self.names)}
        cells = [[place[w] for w in t if w in place] for t in texts]
        self.row = np.repeat(np.arange(len(texts)), [len(c) for c in cells])
        self.col = np.fromiter((i for c in cells for i in c), np.int64, len(self.row))

    def telling(self, rows: np.ndarray, target: np.ndarray, most: int) -> np.ndarray:
        """The features whose presence departs most from chance (chi-square) between the classes."""
        weight = np.zeros(target.shape)
        weight[rows] = 1
        n = np.bincount(self.col, weight[self.row], len(self.names))
        yes = np.bincount(self.col, (weight * target)[self.row], len(self.names))
        share = target[rows].mean() if len(rows) else 0
        expected = np.maximum(n * share, 1e-9)
        chi = np.maximum(np.abs(yes - expected) - 0.5, 0) ** 2 / (expected * max(1 - share, 1e-9))
        best = np.argsort(-chi, kind="stable")[:most]
        return best[chi[best] >= LEAST_CHI_SQUARE]

    def fit(self, rows: np.ndarray, earlier: np.ndarray, target: np.ndarray) -> Link:
        """Logistic regression over ``rows`` with a quadratic penalty, by Newton's method."""
        chosen = self.telling(rows, target, MOST_FEATURES)
        place = np.full(len(self.names), -1)
        place[chosen] = np.arange(len(chosen))
        x = np.zeros((len(target), len(chosen) + earlier.shape[1] + 1))
        used = place[self.col] >= 0
        x[self.row[used], place[self.col[used]]] = 1
        x[:, len(chosen):-1], x[:, -1] = earlier, 1
        x, y = x[rows], target[rows]
        penalty = np.append(np.full(x.shape[1] - 1, PENALTY), 1e-3)
        w = np.zeros(x.shape[1])
        for _ in range(10):
            p = logistic(x @ w)
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (y - p) - penalty * w)
            w += step
            if np.abs(step).max() < 1e-2:
                break
        return Link({self.names[i]: k for k, i in enumerate(chosen)}, w)


def fit_chain(texts: list[set[str]], targets: np.ndarray) -> list[Link]:
    """One model per column of ``targets``, in that order; NaN marks missing judgements."""
    presence, fold = Presence(texts), np.arange(len(texts)) % FOLDS
    earlier, chain = np.zeros((len(texts), 0)), []
    for judged in targets.T:
        known, target = ~np.isnan(judged), np.nan_to_num(judged)
        unseen = np.zeros(len(texts))
        for k in range(FOLDS):
            mine = np.flatnonzero(fold == k)
            if len(mine):
                part = presence.fit(np.flatnonzero(known & (fold != k)), earlier, target)
                unseen[mine] = part.score([texts[i] for i in mine], earlier[mine])
        chain.append(presence.fit(np.flatnonzero(known), earlier, target))
        earlier = np.column_stack([earlier, unseen])
    return chain


def predict_chain(chain: list[Link], texts: list[set[str]]) -> np.ndarray:
    """Probabilities, one column per category."""
    found = np.zeros((len(texts), 0))
    for link in chain:
        found = np.column_stack([found, link.score(texts, found)])
    return found


def candidate_features(rows: DataFrame, categories: Sequence[str]) -> list[str]:
    """The features of the labelled ``rows`` that tell most about any category, by chi-square."""
    counts = {c: F.count_if(F.col(c) == 1).cast("double") for c in categories}
    totals = rows.agg(F.count(F.lit(1)).alias("all"), *[n.alias(c) for c, n in counts.items()]).first()
    seen = (rows.select(F.explode("features").alias("feature"), *categories).groupBy("feature")
            .agg(F.count(F.lit(1)).alias("n"), *[n.alias(c) for c, n in counts.items()]).where("n >= 3"))

    def chi_square(c: str) -> Column:
        share = totals[c] / max(totals["all"], 1)
        expected = F.col("n") * share + 1e-9
        return F.pow(F.greatest(F.abs(F.col(c) - expected) - 0.5, F.lit(0.0)), 2) / (expected * max(1 - share, 1e-9))

    best = seen.select("feature", F.greatest(*[F.lit(0.0), *[chi_square(c) for c in categories]]).alias("chi"))
    return [r["feature"] for r in best.where(F.col("chi") >= LEAST_CHI_SQUARE)
            .orderBy(F.desc("chi"), "feature").limit(MOST_CANDIDATES).collect()]


def judgements(labels: DataFrame, categories: Sequence[str], id_col: str) -> DataFrame:
    """(labelled_id, categories): one row per document judged in the last category, NULL for missing earlier judgements."""
    return (labels.where(F.col(categories[-1]).isin(0, 1) & F.col(id_col).isNotNull())
            .groupBy(F.col(id_col).alias("labelled_id"))
            .agg(*[F.max(F.when(F.col(c).isin(0, 1), F.col(c))).cast("double").alias(c) for c in categories]))


def train(docs: DataFrame, labels: DataFrame, categories: Sequence[str] = CATEGORIES, most: int = MOST_LABELLED,
          id_col: str = "doc_id", text_col: str = "text") -> list[Link]:
    """Trains on at most ``most`` labelled documents, picked by a hash of their id.

    Rows without id, text or a judgement of the last category are not used. Without any usable
    row the chain is empty. The driver only gets the features that tell something about a category.
    """
    picked = (judgements(labels, categories, id_col)
              .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(most))

    @F.pandas_udf("array<string>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(features_of(t)) for t in texts])

    tables = ScratchTables(docs.sparkSession, "toxicity")
    rows = tables.write(docs.select(F.col(id_col).alias("labelled_id"), F.col(text_col).alias("labelled_text"))
                        .where("labelled_text is not null").join(F.broadcast(picked), "labelled_id")
                        .select("labelled_id", features("labelled_text").alias("features"), *categories), "labelled")
    telling = F.lit(candidate_features(rows, categories)).cast("array<string>")
    found = rows.select("labelled_id", F.array_intersect("features", telling).alias("features"), *categories).toPandas()
    tables.drop(rows)
    if found.empty:
        return []
    found = found.sort_values("labelled_id", kind="stable")
    return fit_chain([set(w) for w in found["features"]], found[list(categories)].to_numpy(float))


def score_documents(docs: DataFrame, chain: list[Link], categories: Sequence[str] = CATEGORIES,
                    text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``toxicity`` of one probability per category.

    Null and empty texts have no words and get the probabilities of an empty text. With an
    empty chain all probabilities are 0.
    """
    known = frozenset(f for link in chain for f in link.features)

    @F.pandas_udf(", ".join(f"{c} double" for c in categories))
    def probabilities(texts: pd.Series) -> pd.DataFrame:
        found = predict_chain(chain, [features_of(t) & known for t in texts]) if chain else np.zeros((len(texts), len(categories)))
        return pd.DataFrame(found, columns=list(categories))

    return docs.withColumn("toxicity", probabilities(text_col))


def toxic_documents(docs: DataFrame, labels: DataFrame, categories: Sequence[str] = CATEGORIES, threshold: float = 0.5,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, one probability per category) of each document whose last category reaches ``threshold``.

    A null text is judged like an empty one. Without labels nothing is toxic.
    """
    chain = train(docs, labels, categories, id_col=id_col, text_col=text_col)
    scored = score_documents(docs.select(id_col, text_col), chain, categories, text_col)
    return scored.where(F.col("toxicity")[categories[-1]] >= threshold).select(id_col, "toxicity.*")


def drop_toxic(docs: DataFrame, labels: DataFrame, categories: Sequence[str] = CATEGORIES, threshold: float = 0.5,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without its toxic documents; all columns of the others stay, null texts included."""
    scored = score_documents(docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text")),
                             train(docs, labels, categories, id_col=id_col, text_col=text_col), categories)
    return scored.where(F.col("toxicity")[categories[-1]] < threshold).select("row.*")


def toxic_share(docs: DataFrame, labels: DataFrame, groups: Sequence[str], categories: Sequence[str] = CATEGORIES,
                threshold: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(groups, documents, labelled, labelled_toxic, toxic, toxic_share) per group of documents.

    People's judgement of the last category stands; all other documents are scored by the chain, and
    null and blank texts are not toxic. NULL is a group of its own. If people found only
    toxic or only harmless documents, nothing can be learned: ``toxic`` and ``toxic_share`` are NULL.
    """
    verdict = F.col("judged") == 1
    judged = judgements(labels, categories, id_col).select("labelled_id", F.col(categories[-1]).alias("judged"))
    open_text = F.when(F.col("judged").isNull() & F.col("body").rlike(r"\S"), F.col("body"))
    rows = (docs.select(F.struct(*groups).alias("group"), F.col(id_col).alias("id"), F.col(text_col).alias("body"))
            .join(judged, F.col("id") == F.col("labelled_id"), "left").select("group", "judged", open_text.alias("text")))
    scored = score_documents(rows, train(docs, labels, categories, id_col=id_col, text_col=text_col), categories)
    learned = F.col("text").isNotNull() & (F.col("toxicity")[categories[-1]] >= threshold)
    counted = materialize(scored.groupBy("group").agg(
        F.count(F.lit(1)).alias("documents"), F.count("judged").alias("labelled"), F.count_if(verdict).alias("labelled_toxic"),
        F.count_if(F.coalesce(verdict, learned)).alias("toxic")), "toxic_share")
    people = counted.agg(F.sum("labelled").alias("labelled"), F.sum("labelled_toxic").alias("toxic")).first()
    toxic = F.when(F.lit(0 < (people["toxic"] or 0) < (people["labelled"] or 0)), F.col("toxic"))
    return counted.select("group.*", "documents", "labelled", "labelled_toxic", toxic.alias("toxic"),
                          (toxic / F.col("documents")).alias("toxic_share"))
