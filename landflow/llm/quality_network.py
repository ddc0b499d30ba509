"""A convolutional network over bytes that rates the quality of a document.

Filters slide over the bytes of overlapping chunks that cover the whole text. A chunk
keeps each filter's highest response; the document's mean and highest over its chunks
give one probability. The network is small enough to train in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landflow.llm.batches import in_small_batches
from landflow.llm.labelled import held_out, training_sample

WIDTH, FILTERS = 5, 16
CHUNK, OVERLAP = 256, 32
PAD = 256
#: Chunks whose responses are held at a time.
CHUNKS_AT_ONCE = 512
TRAIN_DOCUMENTS, TRAIN_CHARS, EPOCHS, BATCH = 2400, 20_000, 12, 32


def chunked(text: str | None) -> np.ndarray:
    """The text's bytes in rows of CHUNK that overlap; the last is padded, an empty text is all padding."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    rows = max(1, -(-(len(raw) - OVERLAP) // (CHUNK - OVERLAP)))
    padded = np.full(rows * (CHUNK - OVERLAP) + OVERLAP, PAD, np.int16)
    padded[:len(raw)] = raw
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::CHUNK - OVERLAP]


class ByteNetwork:
    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.tables = rng.normal(0, 0.3, (WIDTH, PAD + 1, FILTERS)).astype(np.float32)
        self.bias = np.zeros(FILTERS, np.float32)
        self.out = rng.normal(0, 0.1, 2 * FILTERS).astype(np.float32)
        self.shift = np.zeros(1, np.float32)

    def responses(self, chunks: np.ndarray) -> np.ndarray:
        """Every filter at every place: sums of one table row for each byte below the filter."""
        places = chunks.shape[1] - WIDTH + 1
        total = np.take(self.tables[0], chunks[:, :places], axis=0)
        for k in range(1, WIDTH):
            total += np.take(self.tables[k], chunks[:, k:k + places], axis=0)
        return total

    def pooled(self, chunks: np.ndarray) -> np.ndarray:
        parts = [self.responses(chunks[i:i + CHUNKS_AT_ONCE]).max(1) for i in range(0, len(chunks), CHUNKS_AT_ONCE)]
        return np.tanh(np.concatenate(parts) + self.bias)

    def combined(self, pooled: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per document, the mean and the highest of its chunks; and the logit."""
        sizes = np.diff(np.append(starts, len(pooled)))[:, None]
        both = np.hstack([np.add.reduceat(pooled, starts) / sizes, np.maximum.reduceat(pooled, starts)])
        return both, both @ self.out + self.shift

    def score(self, texts: list[str | None]) -> np.ndarray:
        chunks = [chunked(t) for t in texts]
        starts = np.cumsum([0, *map(len, chunks)])[:-1]
        logit = self.combined(self.pooled(np.concatenate(chunks)), starts)[1]
        return 1 / (1 + np.exp(-np.clip(logit.astype(np.float64), -30, 30)))

    def gradients(self, chunks: list[np.ndarray], labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean log loss. Only the places that won the pooling have any."""
        x, sizes = np.concatenate(chunks), np.array([len(c) for c in chunks])
        starts, owner = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(chunks)), sizes)
        responses = self.responses(x)
        won = responses.argmax(1)
        pooled = np.tanh(np.take_along_axis(responses, won[:, None], 1)[:, 0] + self.bias)
        both, logit = self.combined(pooled, starts)
        error = ((1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels) / len(labels)).astype(np.float32)
        top = pooled == both[owner, FILTERS:]
        back = error[owner][:, None] * (self.out[:FILTERS] / sizes[owner][:, None] + self.out[FILTERS:] * top) * (1 - pooled**2)
        tables = np.zeros_like(self.tables)
        filters = np.broadcast_to(np.arange(FILTERS), won.shape)
        for k in range(WIDTH):
            np.add.at(tables[k], (np.take_along_axis(x, won + k, 1), filters), back)
        return [tables, back.sum(0), both.T @ error, error.sum(keepdims=True)]

    def fit(self, texts: list[str], labels: np.ndarray, epochs: int = EPOCHS, rate: float = 0.01, seed: int = 0) -> ByteNetwork:
        """Adam over shuffled batches, with a rate that falls to zero."""
        weights = [self.tables, self.bias, self.out, self.shift]
        means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        chunks, rng, step = [chunked(t) for t in texts], np.random.default_rng(seed), 0
        steps = epochs * -(-len(texts) // BATCH)
        for _ in range(epochs):
            order = rng.permutation(len(texts))
            for low in range(0, len(order), BATCH):
                rows, step = order[low:low + BATCH], step + 1
                now = rate * (1 - step / (steps + 1))
                for w, m, s, g in zip(weights, means, squares, self.gradients([chunks[i] for i in rows], labels[rows])):
                    m += 0.1 * (g - m)
                    s += 0.01 * (g * g - s)
                    w -= now * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
        return self


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_DOCUMENTS, chars: int = TRAIN_CHARS) -> ByteNetwork:
    """A network from a bounded sample with both labels alike, then shifted to their true shares.

    Without labels of both kinds, every document gets the share of label 1 (a half if there are none).
    """
    sample, share = training_sample(docs, labels, "quality", rows, chars)
    network, y = ByteNetwork(), sample["quality"].to_numpy(np.float32)
    if len(set(y)) == 2:
        network.fit(sample["text"].tolist(), y)
        network.shift += np.log(share / (1 - share)) - np.log(y.mean() / (1 - y.mean()))
    else:
        network.out[:] = 0
        network.shift[:] = 0 if not len(y) else 4 * (2 * y[0] - 1)
    return network


def quality_score(network: ByteNetwork):
    """Column function: probability that a text is of good quality. Null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        sizes = texts.str.len().fillna(0).cumsum() // 1_000_000
        return pd.Series(np.concatenate([network.score(part.tolist()) for _, part in texts.groupby(sizes.to_numpy())]))

    return score


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per document: whether it was held out from training, its score, and the predicted label."""
    docs = spark.read.parquet(f"{input_dir}/documents.parquet").select("doc_id", "text")
    network = train(docs, spark.read.parquet(f"{input_dir}/labels.parquet"))
    scored = in_small_batches(docs).select("doc_id", held_out().alias("held_out"), quality_score(network)("text").alias("score"))
    return scored.select("*", (F.col("score") >= 0.5).cast("int").alias("predicted"))
