"""Quality classifier: a byte-level convolutional network in numpy.

A document is cut into overlapping chunks that cover all of its bytes.  Learned
filters run over each chunk and are max-pooled there; the mean and the maximum
over chunks are combined into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK, HOP = 512, 384
WIDTH, STEP = 12, 4
EMBEDDING, FILTERS, HIDDEN = 4, 32, 16
TRAINING_DOCUMENTS, TRAINING_CHUNKS = 6000, 24
PAD = 0
CHUNKS_AT_ONCE = 1024


def chunks(text: str | None) -> np.ndarray:
    """Rows of CHUNK bytes that cover the text; the last ends with it, a short text is padded."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    if len(data) <= CHUNK:
        return np.pad(data, (0, CHUNK - len(data)), constant_values=PAD)[None]
    starts = np.append(np.arange(0, len(data) - CHUNK, HOP), len(data) - CHUNK)
    return np.lib.stride_tricks.sliding_window_view(data, CHUNK)[starts]


class QualityModel:
    """Weights by name; `probability` scores documents, `learn` takes one optimiser step."""

    def __init__(self, seed: int = 0):
        random = np.random.default_rng(seed)
        shapes = {"bytes": (256, EMBEDDING), "filters": (WIDTH * EMBEDDING, FILTERS), "filter_bias": (FILTERS,), "hidden": (2 * FILTERS, HIDDEN), "hidden_bias": (HIDDEN,), "out": (HIDDEN,), "out_bias": (1,)}
        self.weights = {k: (random.normal(size=s) * (0 if "bias" in k else 1 if k == "bytes" else (2 / s[0]) ** 0.5)).astype(np.float32) for k, s in shapes.items()}
        self._moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in self.weights.items()}
        self._steps = 0

    def _responses(self, rows: np.ndarray) -> np.ndarray:
        """Response of each filter (last axis) at each place (middle axis) of each chunk, without bias."""
        w = self.weights
        seen = w["bytes"][rows].reshape(len(rows), CHUNK * EMBEDDING)
        fields = np.lib.stride_tricks.sliding_window_view(seen, WIDTH * EMBEDDING, axis=1)[:, :: STEP * EMBEDDING]
        response = np.ascontiguousarray(fields).reshape(-1, WIDTH * EMBEDDING) @ w["filters"]
        return response.reshape(len(rows), -1, FILTERS)

    def _pooled(self, responses: np.ndarray) -> np.ndarray:
        return np.maximum(responses.max(axis=1) + self.weights["filter_bias"], 0)

    def _combined(self, pooled: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        w = self.weights
        features = np.concatenate([np.add.reduceat(pooled, starts) / counts[:, None], np.maximum.reduceat(pooled, starts)], axis=1)
        hidden = np.maximum(features @ w["hidden"] + w["hidden_bias"], 0)
        return features, hidden, 1 / (1 + np.exp(-np.clip(hidden @ w["out"] + w["out_bias"], -30, 30)))

    def probability(self, documents: list[np.ndarray]) -> np.ndarray:
        """Probability of good quality of each document, given as its chunks."""
        if not documents:
            return np.zeros(0)
        counts = np.array([len(d) for d in documents])
        rows = np.concatenate(documents)
        pooled = np.concatenate([self._pooled(self._responses(rows[i : i + CHUNKS_AT_ONCE])) for i in range(0, len(rows), CHUNKS_AT_ONCE)])
        return self._combined(pooled, np.cumsum(counts) - counts, counts)[2].astype(float)

    def learn(self, documents: list[np.ndarray], good: np.ndarray, rate: float) -> None:
        """One Adam step on the cross-entropy of a few documents."""
        w = self.weights
        counts = np.array([len(d) for d in documents])
        starts, owner, rows = np.cumsum(counts) - counts, np.repeat(np.arange(len(counts)), counts), np.concatenate(documents)
        responses = self._responses(rows)
        pooled, place = self._pooled(responses), responses.argmax(axis=1)
        features, hidden, probability = self._combined(pooled, starts, counts)
        error = ((probability - good) / len(good)).astype(np.float32)
        back = np.outer(error, w["out"]) * (hidden > 0)
        gradient = {"out": hidden.T @ error, "out_bias": error.sum(keepdims=True), "hidden": features.T @ back, "hidden_bias": back.sum(axis=0)}
        back = back @ w["hidden"].T
        top = pooled == features[owner, FILTERS:]
        back = (back[owner, :FILTERS] / counts[owner, None] + back[owner, FILTERS:] * top) * (pooled > 0)
        at = STEP * place[..., None] + np.arange(WIDTH)
        read = rows[np.arange(len(rows))[:, None, None], at]
        gradient |= {"filter_bias": back.sum(axis=0), "filters": np.einsum("nf,nfk->kf", back, w["bytes"][read].reshape(*place.shape, -1), optimize=True)}
        onto = (back[..., None] * w["filters"].T).reshape(-1, EMBEDDING)
        gradient["bytes"] = np.stack([np.bincount(read.ravel(), onto[:, i], 256) for i in range(EMBEDDING)], axis=1)
        self._steps += 1
        for name, g in gradient.items():
            mean, square = self._moments[name]
            mean += 0.1 * (g - mean)
            square += 0.001 * (g * g - square)
            w[name] -= (rate * (mean / (1 - 0.9**self._steps)) / (np.sqrt(square / (1 - 0.999**self._steps)) + 1e-8)).astype(np.float32)


def train(documents: list[np.ndarray], good: np.ndarray, steps: int = 480, batch: int = 64) -> QualityModel:
    """Fits the network to labelled documents; without any it answers about one half."""
    model, random = QualityModel(), np.random.default_rng(1)
    order = np.zeros(0, int)
    for step in range(steps if documents else 0):
        while len(order) < batch:
            order = np.append(order, random.permutation(len(documents)))
        chosen, order = order[:batch], order[batch:]
        model.learn([documents[j] for j in chosen], good[chosen], 0.004 * (1 - step / steps))
    return model


def training_rows(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> DataFrame:
    """`text` and `quality` of at most `limit` labelled documents, picked by a hash of their doc_id.

    Documents whose labels disagree are left out.
    """
    clear = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("_most")).where("quality = _most")
    picked = clear.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return docs.select("doc_id", "text").join(picked, "doc_id").select("text", "quality")


def fit_quality(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Trains on a sample of at most `limit` labelled documents, each with at most TRAINING_CHUNKS of its chunks, evenly spread."""

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                all_chunks = chunks(text)
                rows.append(all_chunks[np.unique(np.linspace(0, len(all_chunks) - 1, TRAINING_CHUNKS).astype(int))].tobytes())
            yield pd.DataFrame({"chunks": rows, "quality": batch["quality"]})

    sample = training_rows(docs, labels, limit).mapInPandas(spread, "chunks binary, quality int").toPandas().sort_values(["chunks", "quality"])
    return train([np.frombuffer(c, np.uint8).reshape(-1, CHUNK) for c in sample["chunks"]], sample["quality"].to_numpy(np.float32))


def with_quality(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """Adds the probability of good quality of each whole text; NULL texts are scored as empty ones."""
    weights = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        found, held, size = [], [], 0
        for text in texts:
            held.append(chunks(text))
            size += len(held[-1])
            if size >= CHUNKS_AT_ONCE:
                found.append(weights.value.probability(held))
                held, size = [], 0
        return pd.Series(np.concatenate([*found, weights.value.probability(held)]))

    return docs.withColumn(column, score("text"))
