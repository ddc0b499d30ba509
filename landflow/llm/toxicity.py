"""Toxicity by category, with a chain of linear classifiers.

Categories are predicted one after the other, and each model also sees the
probabilities of the categories before it. For training these come from models that did
not see the document, so later models learn how far earlier ones can be trusted.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landflow.llm.batches import in_small_batches
from landflow.llm.labelled import held_out, training_sample

#: Words that put a toxic document in a category. The last category is the label itself.
CATEGORY_WORDS: Mapping[str, Sequence[str]] = {
    "name_calling": ("idiot", "moron", "loser", "clown", "scum", "trash"),
    "contempt": ("pathetic", "worthless", "disgusting", "stupid"),
}
LAST = "toxic"
#: Word beginnings of this length are terms too: they catch inflected and compound forms.
STEM = 5
TRAIN_DOCUMENTS, TRAIN_CHARS = 4000, 20_000
#: Terms whose shares differ by fewer standard errors are taken for chance.
LEAST_ERRORS = 4
TERMS, LEAST_DOCUMENTS, FOLDS, STEPS = 400, 5, 3, 150


def terms_of(text: str | None) -> set[str]:
    words = set(re.findall(r"\w+", (text or "").lower()))
    return words | {w[:STEM] + "*" for w in words if len(w) >= STEM}


def telling_terms(terms: Sequence[set[str]], labels: np.ndarray, most: int = TERMS) -> list[str]:
    """The terms whose share of documents differs most between the labels, in standard errors."""
    seen = [Counter(t for s, y in zip(terms, labels) if y == v for t in s) for v in (0, 1)]
    sizes = np.maximum([(labels == 0).sum(), (labels == 1).sum()], 1)
    names = sorted(t for t in seen[0].keys() | seen[1].keys() if seen[0][t] + seen[1][t] >= LEAST_DOCUMENTS)
    if not names:
        return []
    n = np.array([[s[t] for t in names] for s in seen])
    share = n.sum(0) / sizes.sum()
    score = np.abs(n[1] / sizes[1] - n[0] / sizes[0]) / np.sqrt(share * (1 - share) * (1 / sizes).sum() + 1e-12)
    return [names[i] for i in np.argsort(-score, kind="stable")[:most] if score[i] >= LEAST_ERRORS]


def fit_linear(x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = STEPS, penalty: float = 1e-4) -> np.ndarray:
    """Weights of a logistic regression, the intercept last, by Adam on all rows."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    w, m, s = (np.zeros(x.shape[1]) for _ in range(3))
    weight = weight / max(weight.sum(), 1e-12)
    for step in range(1, steps + 1):
        g = x.T @ (weight * (probability(x, w) - y)) + penalty * w
        m, s = 0.9 * m + 0.1 * g, 0.99 * s + 0.01 * g * g
        w -= 0.2 * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-9)
    return w


def probability(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:x.shape[1]] + (w[-1] if x.shape[1] < len(w) else 0), -30, 30)))


class ClassifierChain:
    """One linear model per category, each fed with the probabilities of those before it."""

    def __init__(self, categories: Sequence[str]):
        self.categories, self.columns, self.models = list(categories), {}, []

    def features(self, terms: Sequence[set[str]]) -> np.ndarray:
        x = np.zeros((len(terms), len(self.columns)), np.float32)
        for i, found in enumerate(terms):
            x[i, [self.columns[t] for t in found if t in self.columns]] = 1
        return x

    def fit(self, texts: Sequence[str], labels: Mapping[str, np.ndarray], weight: np.ndarray) -> ClassifierChain:
        terms = [terms_of(t) for t in texts]
        chosen = dict.fromkeys(t for c in self.categories for t in telling_terms(terms, labels[c]))
        self.columns = {t: i for i, t in enumerate(chosen)}
        x, fold = self.features(terms), np.arange(len(texts)) % FOLDS
        for c in self.categories:
            y = labels[c].astype(np.float64)
            self.models.append(fit_linear(x, y, weight))
            unseen = np.zeros(len(x))
            for k in range(FOLDS):
                rest = fold != k
                unseen[~rest] = probability(x[~rest], fit_linear(x[rest], y[rest], weight[rest]))
            x = np.hstack([x, unseen[:, None].astype(np.float32)])
        return self

    def predict(self, texts: Sequence[str | None]) -> np.ndarray:
        """A column of probabilities per category."""
        x = self.features([terms_of(t) for t in texts])
        for model in self.models:
            x = np.hstack([x, probability(x, model)[:, None].astype(np.float32)])
        return x[:, len(self.columns):].astype(np.float64)


def train(docs: DataFrame, labels: DataFrame, words: Mapping[str, Sequence[str]] = CATEGORY_WORDS,
          rows: int = TRAIN_DOCUMENTS, chars: int = TRAIN_CHARS) -> ClassifierChain:
    """A chain from a bounded sample, weighted to the labels' true shares. Without labels all scores are a half."""
    sample, share = training_sample(docs, labels, LAST, rows, chars)
    toxic = sample[LAST].to_numpy(np.int64)
    found = [terms_of(t) for t in sample["text"]]
    known = {c: toxic * np.array([not s.isdisjoint(w) for s in found], np.int64) for c, w in words.items()}
    rate = toxic.mean() if len(toxic) else 0.5
    weight = np.where(toxic == 1, share / max(rate, 1e-9), (1 - share) / max(1 - rate, 1e-9))
    return ClassifierChain([*words, LAST]).fit(sample["text"].tolist(), {**known, LAST: toxic}, weight)


def toxicity_score(chain: ClassifierChain):
    """Column function: a struct of one probability per category. Null counts as empty."""

    @F.pandas_udf(", ".join(f"{c} double" for c in chain.categories))
    def score(texts: pd.Series) -> pd.DataFrame:
        parts = [chain.predict(texts.iloc[i:i + 1000].tolist()) for i in range(0, len(texts), 1000)]
        return pd.DataFrame(np.concatenate(parts), columns=chain.categories)

    return score


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per document: whether it was held out from training, its probabilities, and whether it counts as toxic."""
    docs = spark.read.parquet(f"{input_dir}/documents.parquet").select("doc_id", "text")
    chain = train(docs, spark.read.parquet(f"{input_dir}/labels.parquet"))
    scored = in_small_batches(docs).select("doc_id", held_out().alias("held_out"), toxicity_score(chain)("text").alias("p"))
    return scored.select("doc_id", "held_out", "p.*", (F.col(f"p.{LAST}") >= 0.5).cast("int").alias("predicted"))
