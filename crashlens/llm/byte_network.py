"""A small convolutional network over bytes, in numpy.

Bytes are embedded, filtered by one layer of learned convolutions and max-pooled over
chunks. The chunks overlap and cover the whole text, however long it is. A hidden layer
sees what was pooled and how full the chunk is, so that a short text is not taken for a
monotonous one; the mean or the maximum of the chunks' logits gives one probability.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Adam:
    """Adam updates of a dict of arrays, in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.first = {k: np.zeros_like(v) for k, v in weights.items()}
        self.second = {k: np.zeros_like(v) for k, v in weights.items()}

    def update(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for k, g in gradients.items():
            self.first[k] += 0.1 * (g - self.first[k])
            self.second[k] += 0.01 * (g * g - self.second[k])
            first, second = self.first[k] / (1 - 0.9**self.steps), self.second[k] / (1 - 0.99**self.steps)
            self.weights[k] -= self.rate * first / (np.sqrt(second) + 1e-7)


class Network:
    """What numpy networks have in common: ``weights``, a dict of float32 arrays."""

    weights: dict[str, np.ndarray]

    def vector(self) -> np.ndarray:
        """All weights in one array."""
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def with_vector(self, values: np.ndarray) -> Self:
        """Take all weights from one array."""
        at = 0
        for name, w in self.weights.items():
            self.weights[name] = np.array(values[at : at + w.size], dtype=np.float32).reshape(w.shape)
            at += w.size
        return self


def mean_weights(trained: DataFrame) -> tuple[np.ndarray, int]:
    """The mean of networks that tasks trained apart, each weighing what it has ``seen``, and the sum of that.

    ``trained`` has the columns ``seen`` and ``weights``; without rows, the mean is empty.
    """
    each = trained.select("seen", F.posexplode("weights").alias("at", "weight"))
    means = each.groupBy("at").agg((F.sum(F.col("weight") * F.col("seen")) / F.sum("seen")).alias("mean"), F.sum("seen").alias("seen")).toPandas()
    return means.sort_values("at")["mean"].to_numpy(), int(means["seen"].max()) if len(means) else 0


class ByteNetwork(Network):
    """Probability that a text is of class 1.

    ``chunk`` bytes are pooled together and successive chunks share ``overlap`` bytes.
    ``combine`` is "mean" for a quality of the whole text, "max" for something that may
    stand anywhere in it.
    """

    def __init__(
        self,
        chunk: int = 512,
        overlap: int = 32,
        filters: int = 32,
        width: int = 8,
        stride: int = 4,
        dims: int = 8,
        hidden: int = 16,
        combine: str = "mean",
        seed: int = 7,
    ):
        rng = np.random.default_rng(seed)
        self.chunk, self.overlap, self.width, self.stride, self.dims, self.combine = chunk, overlap, width, stride, dims, combine
        scale = 1 / np.sqrt(width * dims)
        self.weights = {
            "bytes": rng.normal(0, 1, (256, dims)).astype(np.float32),
            "filters": rng.normal(0, scale, (width * dims, filters)).astype(np.float32),
            "shift": np.zeros(filters, dtype=np.float32),
            "hidden": rng.normal(0, 1 / np.sqrt(filters + 1), (filters + 1, hidden)).astype(np.float32),
            "hidden_shift": np.zeros(hidden, dtype=np.float32),
            "out": rng.normal(0, 0.3, hidden).astype(np.float32),
            "bias": np.zeros(1, dtype=np.float32),
        }

    def chunks(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All chunks as rows of bytes, zero-padded, and the index of each text's first chunk."""
        step = self.chunk - self.overlap
        counts = np.array([max(1, -(-(len(t) - self.overlap) // step)) for t in texts], dtype=np.int64)
        padded = b"".join(t.ljust(n * step + self.overlap, b"\0") for t, n in zip(texts, counts, strict=True))
        sizes = counts * step + self.overlap
        first = np.repeat(np.cumsum(sizes) - sizes - step * (np.cumsum(counts) - counts), counts)
        starts = first + step * np.arange(counts.sum())
        windows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(padded, dtype=np.uint8), self.chunk)
        return windows[starts], np.cumsum(counts) - counts

    def _pooled(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows of embedded bytes, and each filter's largest response in each row with its place."""
        embedded = self.weights["bytes"][rows]
        places = (self.chunk - self.width) // self.stride + 1
        row, byte, dim = embedded.strides
        shape = (len(rows), places, self.width * self.dims)
        windows = np.lib.stride_tricks.as_strided(embedded, shape, (row, byte * self.stride, dim))
        responses = windows.reshape(-1, shape[2]) @ self.weights["filters"]
        responses = responses.reshape(len(rows), places, -1)
        return windows, responses.max(axis=1) + self.weights["shift"], responses

    def _judged(self, rows: np.ndarray, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Inputs and activations of the hidden layer, and the logits, of chunks whose responses are pooled."""
        filled = (rows != 0).mean(axis=1, dtype=np.float32)[:, None]
        inputs = np.concatenate((np.maximum(pooled, 0), filled), axis=1)
        hidden = np.tanh(inputs @ self.weights["hidden"] + self.weights["hidden_shift"])
        return inputs, hidden, hidden @ self.weights["out"] + self.weights["bias"]

    def _logits(self, rows: np.ndarray) -> np.ndarray:
        out = np.empty(len(rows), dtype=np.float64)
        for i in range(0, len(rows), 128):
            part = rows[i : i + 128]
            out[i : i + 128] = self._judged(part, self._pooled(part)[1])[2]
        return out

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        if not texts:
            return np.empty(0)
        rows, first = self.chunks(texts)
        logits = self._logits(rows)
        if self.combine == "max":
            return sigmoid(np.maximum.reduceat(logits, first))
        return sigmoid(np.add.reduceat(logits, first) / np.diff(np.append(first, len(rows))))

    def fit(
        self,
        texts: Sequence[bytes],
        labels: np.ndarray,
        epochs: int = 6,
        batch: int = 32,
        rate: float = 0.004,
        max_chunks: int = 24,
        weigh: float = 0.5,
        seed: int = 11,
    ) -> ByteNetwork:
        """Learn from labelled texts; class 1 has the share ``weigh`` of the total weight.

        A step looks at no more than ``max_chunks`` randomly chosen chunks of a text, another
        choice in every epoch. Scoring always covers all of them.
        """
        rng, labels = np.random.default_rng(seed), np.asarray(labels, dtype=np.float64)
        share = min(max(labels.mean(), 1e-3), 1 - 1e-3)
        adam = Adam(self.weights, rate)
        for epoch in range(epochs):
            adam.rate = rate * (1 - epoch / epochs)
            order = rng.permutation(len(texts))
            for i in range(0, len(order), batch):
                chosen = order[i : i + batch]
                rows, first = self.chunks([texts[k] for k in chosen])
                owner = np.repeat(np.arange(len(chosen)), np.diff(np.append(first, len(rows))))
                place = np.lexsort((rng.random(len(rows)), owner))
                kept = np.sort(place[np.arange(len(rows)) - first[owner] < max_chunks])
                weight = np.where(labels[chosen] == 1, weigh / share, (1 - weigh) / (1 - share))
                adam.update(self._gradients(rows[kept], owner[kept], labels[chosen], weight))
        return self

    def _gradients(self, rows: np.ndarray, owner: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        windows, pooled, responses = self._pooled(rows)
        inputs, hidden, logits = self._judged(rows, pooled)
        first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        if self.combine == "max":
            top = np.maximum.reduceat(logits, first)
            part = (logits == top[owner]).astype(np.float64)
        else:
            counts = np.diff(np.append(first, len(rows)))
            top, part = np.add.reduceat(logits, first) / counts, 1 / counts[owner]
        slope = (((sigmoid(top) - labels) * weight / len(labels))[owner] * part).astype(np.float32)
        inner = slope[:, None] * self.weights["out"] * (1 - hidden * hidden)
        back = (inner @ self.weights["hidden"].T)[:, :-1] * (pooled > 0)
        place = responses.argmax(axis=1)
        seen = windows[np.arange(len(rows))[:, None], place]
        spread = (back[:, :, None] * self.weights["filters"].T).reshape(-1, self.dims)
        at = (place[:, :, None] * self.stride + np.arange(self.width)).reshape(len(rows), -1)
        hit = np.take_along_axis(rows, at, axis=1).ravel()
        return {
            "out": hidden.T @ slope,
            "hidden": inputs.T @ inner,
            "hidden_shift": inner.sum(axis=0),
            "bias": slope.sum(keepdims=True),
            "shift": back.sum(axis=0),
            "filters": np.einsum("bf,bfk->kf", back, seen),
            "bytes": np.stack([np.bincount(hit, spread[:, d], 256) for d in range(self.dims)], axis=1).astype(np.float32),
        }
