"""Rule statistics of documents, and an isolation forest that rejects those with unusual ones.

The statistics count words, symbols, repeated lines and repeated passages. Documents
that break a plain limit are rejected at once. For the rest, trees of random splits
isolate unusual combinations of rates in few steps; how short the average path may be is
calibrated on labelled documents, so that nearly all good ones stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from crashlens.llm.texts import WHITE_SPACE, blocks, documents, joined, labelled_sample, labels, window_hashes, word_hashes

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
REPEAT_WIDTH = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def _among(characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters)] = True
    return table


_IS_SYMBOL = _among(SYMBOLS)
_IS_MARK = _among(b"!\"'()*+,-./:;=?@[\\]^_`{}~#$%&|<>")
_IS_CAPITAL = _among(bytes(range(ord("A"), ord("Z") + 1)))
_IS_WORD_CHARACTER = np.array([(b & 0xC0) != 0x80 for b in range(256)]) & ~WHITE_SPACE


def rule_statistics(texts: list[bytes]) -> np.ndarray:
    """One row of ``STATISTICS`` for each text, then its punctuation marks and capital letters."""
    data, begins = joined(texts)
    words, first = word_hashes(data, begins)
    out = np.zeros((len(texts), len(STATISTICS) + 2), dtype=np.int64)
    out[:, 0] = np.diff(first)
    for column, table in ((1, _IS_WORD_CHARACTER), (2, _IS_SYMBOL), (5, _IS_MARK), (6, _IS_CAPITAL)):
        hits = table[data]
        out[:, column] = [np.count_nonzero(hits[a:b]) for a, b in zip(begins[:-1], begins[1:], strict=True)]
    for i, text in enumerate(texts):
        lines = [line for line in text.split(b"\n") if line.strip()]
        out[i, 3] = len(lines) - len(set(lines))
        out[i, 4] = repeated_words(words[first[i] : first[i + 1]])
    return out


def repeated_words(words: np.ndarray, width: int = REPEAT_WIDTH) -> int:
    """How many words lie in a window of ``width`` words that the text holds twice or more."""
    windows = window_hashes(words, width)
    if len(windows) < 2:
        return 0
    order = np.argsort(windows, kind="stable")
    ranked = windows[order]
    same = ranked[1:] == ranked[:-1]
    if not same.any():
        return 0
    found = order[np.append(same, False) | np.append(False, same)]
    depth = np.zeros(len(words) + 1, dtype=np.int64)
    depth[found] += 1
    depth[found + width] -= 1
    return int(np.count_nonzero(np.cumsum(depth)))


def base_failed(statistics: np.ndarray) -> np.ndarray:
    """Too few words, or too many of them in repeated passages."""
    n_words, n_repeat = statistics[:, 0], statistics[:, 4]
    return (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEAT_PERCENT * n_words)


def rates(statistics: np.ndarray) -> np.ndarray:
    """The statistics as rates that do not depend on a text's length."""
    n_words, word_chars, symbols, dup_lines, repeats, marks, capitals = statistics.astype(np.float64).T
    per_word = np.maximum(n_words, 1)
    columns = (word_chars / per_word, symbols / per_word, dup_lines / per_word, repeats / per_word, marks / per_word, capitals / per_word)
    return np.sqrt(np.stack(columns, axis=1))


class IsolationForest:
    """Random trees over a bounded sample; unusual rows end after few splits."""

    def __init__(self, rows: np.ndarray, trees: int = 100, sample: int = 1024, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.sample = max(2, min(sample, len(rows)))
        self.depth = int(np.ceil(np.log2(self.sample)))
        self.trees = [self._grow(rows[rng.permutation(len(rows))[: self.sample]], rng) for _ in range(trees)]
        self.limit = np.inf

    def _grow(self, rows: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, ...]:
        """Arrays by node: feature, split, first child (a leaf is its own child), path length."""
        feature, split, child, path = [0], [np.inf], [0], [0.0]
        waiting = [(0, rows, 0)]
        while waiting:
            node, part, depth = waiting.pop()
            low, high = (part.min(axis=0), part.max(axis=0)) if len(part) else (0, 0)
            varied = np.flatnonzero(np.asarray(high) > low)
            if depth >= self.depth or not len(varied):
                path[node], child[node] = depth + expected_path(len(part)), node
                continue
            k = int(rng.choice(varied))
            feature[node], split[node], child[node] = k, rng.uniform(low[k], high[k]), len(feature)
            for side in (part[part[:, k] < split[node]], part[part[:, k] >= split[node]]):
                waiting.append((len(feature), side, depth + 1))
                feature.append(0), split.append(np.inf), child.append(0), path.append(0.0)
        return np.array(feature), np.array(split), np.array(child), np.array(path)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 and 1; the shorter the average path, the higher."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for feature, split, child, path in self.trees:
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(self.depth):
                node = child[node] + (rows[every, feature[node]] >= split[node])
            total += path[node]
        return 2 ** (-total / len(self.trees) / expected_path(self.sample))

    def calibrate(self, good: np.ndarray, lost: float) -> IsolationForest:
        """Set the highest score allowed: no more than the share ``lost`` of the good rows lies above it."""
        self.limit = float(np.quantile(self.scores(good), 1 - lost, method="higher"))
        return self


def expected_path(n: int) -> float:
    """Average depth at which ``n`` rows are told apart by random splits."""
    return 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else float(n == 2)


def fit_rules(docs: DataFrame, marks: DataFrame, per_class: int = 4000, lost: float = 0.004) -> IsolationForest | None:
    """Learn from at most ``per_class`` labelled documents of either quality.

    The trees grow on the good documents and one bad one per hundred, so that splits reach
    beyond the usual values; the limit lets all but the share ``lost`` of the good ones
    pass. Returns None, which rejects nothing beyond the plain limits, if there are none.
    """
    schema = T.StructType([T.StructField("label", T.LongType()), T.StructField("row", T.ArrayType(T.LongType()))])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in blocks(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column(1).cast(pa.int64()), pa.array(list(rule_statistics(texts)), pa.list_(pa.int64()))], ["label", "row"]
                )

    rows = labelled_sample(docs, marks, "quality", per_class).mapInArrow(measure, schema).collect()
    statistics = np.array([r["row"] for r in rows], dtype=np.int64).reshape(len(rows), len(STATISTICS) + 2)
    good = np.array([r["label"] == 1 for r in rows], dtype=bool)
    order = np.lexsort((*statistics.T, good))
    order = order[~base_failed(statistics[order])]
    usual, unusual = rates(statistics[order][good[order]]), rates(statistics[order][~good[order]])
    if len(usual) < 2:
        return None
    few = unusual[np.linspace(0, len(unusual), len(usual) // 100, endpoint=False, dtype=int)] if len(unusual) else unusual
    return IsolationForest(np.concatenate((usual, few))).calibrate(usual, lost)


def passes(statistics: np.ndarray, forest: IsolationForest | None) -> np.ndarray:
    """Which documents neither break a plain limit nor look unusual to the forest."""
    kept = ~base_failed(statistics)
    if forest is not None and kept.any():
        kept[kept] = forest.scores(rates(statistics[kept])) <= forest.limit
    return kept


def judge_documents(docs: DataFrame, forest: IsolationForest | None) -> DataFrame:
    """(doc_id, the statistics, base_failed, kept) for every row of ``docs``; a null text counts as empty."""
    fields = [docs.schema["doc_id"], *(T.StructField(c, T.LongType()) for c in STATISTICS)]
    schema = T.StructType([*fields, T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType())])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in blocks(batch, "text"):
                found = rule_statistics(texts)
                columns = [found[:, i] for i in range(len(STATISTICS))] + [base_failed(found), passes(found, forest)]
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, columns)], schema.names)

    return docs.select("doc_id", "text").mapInArrow(judge, schema)


def keep_passing(docs: DataFrame, forest: IsolationForest | None) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in blocks(batch, "text"):
                yield part.filter(pa.array(passes(rule_statistics(texts), forest)))

    return docs.mapInArrow(keep, docs.schema)


def document_rules(spark, data_dir: str) -> DataFrame:
    """Rule statistics and verdict for every document."""
    docs = documents(spark, data_dir)
    return judge_documents(docs, fit_rules(docs, labels(spark, data_dir)))
