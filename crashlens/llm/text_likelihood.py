"""How likely whole texts are to a recurrent language model, and to plain word counts.

The model predicts a word in two factors: its class, from the state of a gated recurrent
network, and the word among those of its class, from smoothed counts over the whole corpus.
The most frequent words are classes of their own; the others are classed by how they end.

The network is trained in rounds. In each, every partition of the corpus reads its share of
the texts, starting from the same weights, and the results are averaged. The rounds together
read every text once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.byte_network import mean_weights
from crashlens.llm.quality_classifier import held_out
from crashlens.llm.recurrent_model import RecurrentModel
from crashlens.llm.texts import LOWER_CASE, WHITE_SPACE, blocks, documents, joined, materialize, word_hashes

OWN_CLASSES = 95
END_CLASSES = 32
END = OWN_CLASSES + END_CLASSES
N_CLASSES = END + 1
FREQUENT_WORDS = 200_000
TOKENS_AT_ONCE = 4_000_000


def words_and_ends(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each word and the class of its ending, and each text's first word, with the end last."""
    data, begins = joined(texts)
    data = LOWER_CASE[data]
    words, first = word_hashes(data, begins)
    blank = WHITE_SPACE[data]
    last = data[:-1][blank[1:] & ~blank[:-1]]
    return words.view(np.int64), last % END_CLASSES, first


def count_words(docs: DataFrame) -> DataFrame:
    """(word, ending, n): how often each word occurs in ``docs``, words being known by their hash."""

    def merged(held: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        words, ends, n = (np.concatenate(x) for x in zip(*held, strict=True))
        found, first, place = np.unique(words, return_index=True, return_inverse=True)
        return found, ends[first], np.bincount(place, n).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            for _, texts in blocks(batch, "text"):
                words, ends, _ = words_and_ends(texts)
                held.append(merged([(words, ends, np.ones(len(words), np.int64))]))
                if len(held) > 1 and sum(len(x[0]) for x in held[1:]) > len(held[0][0]):
                    held = [merged(held)]
                if len(held[0][0]) > 2_000_000:
                    yield from rows(held)
                    held = []
        if held:
            yield from rows(held)

    def rows(held: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        words, ends, n = merged(held)
        for i in range(0, len(words), 50_000):
            part = slice(i, i + 50_000)
            yield pa.RecordBatch.from_arrays([pa.array(words[part]), pa.array(ends[part], pa.int32()), pa.array(n[part])], ["word", "ending", "n"])

    found = docs.select("text").mapInArrow(count, "word long, ending int, n long")
    return found.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


class Vocabulary(NamedTuple):
    """What every task knows about words: the frequent ones, and how much the classes hold besides their own words."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    mass: np.ndarray

    def look_up(self, words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class of each word, and its count or 0 if it isn't a frequent one."""
        if not len(self.words):
            return (OWN_CLASSES + ends).astype(np.uint8), np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = self.words[at] == words
        own = known & (self.classes[at] < OWN_CLASSES)
        return np.where(own, self.classes[at], OWN_CLASSES + ends).astype(np.uint8), np.where(known, self.counts[at], 0)


def fit_vocabulary(counts: DataFrame) -> Vocabulary:
    """Gather the most frequent words, ``FREQUENT_WORDS`` at most, and the mass of each class over all words."""
    so_far = F.sum("words").over(Window.orderBy(F.desc("n")))
    sizes = counts.groupBy("n").agg(F.count("*").alias("words")).withColumn("so_far", so_far)
    least = sizes.where(F.col("so_far") <= FREQUENT_WORDS).agg(F.min("n")).first()[0]
    top = counts.where(F.col("n") >= F.lit(least)).toPandas().sort_values(["n", "word"], ascending=[False, True])
    classes = np.minimum(np.arange(len(top)), OWN_CLASSES)
    mass = np.ones(END_CLASSES)
    for r in counts.groupBy("ending").agg(F.sum(F.col("n") + 1).alias("mass")).collect():
        mass[r["ending"]] += r["mass"]
    own = top[:OWN_CLASSES]
    np.subtract.at(mass, own["ending"].to_numpy(int), own["n"].to_numpy(float) + 1)
    order = np.argsort(top["word"].to_numpy(np.int64))
    return Vocabulary(top["word"].to_numpy(np.int64)[order], top["n"].to_numpy(np.int64)[order], classes[order], np.maximum(mass, 1))


def training_rounds(docs: DataFrame, rounds: int) -> list[DataFrame]:
    """Deal the rows out by a hash of their id, so each row is in one round and equal texts are spread over all."""
    turns = F.pmod(F.xxhash64("doc_id"), F.lit(rounds))
    return [docs.where(turns == turn).select("text") for turn in range(rounds)]


def fit_model(docs: DataFrame, vocabulary: Vocabulary, rounds: int = 3) -> RecurrentModel:
    """Train on all of ``docs``, each round on other rows."""
    shared, model = docs.sparkSession.sparkContext.broadcast(vocabulary), RecurrentModel(N_CLASSES)
    for turn, part in enumerate(training_rounds(docs, rounds)):
        start, rate = model.vector(), 0.01 / 2**turn

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            local, seen = RecurrentModel(N_CLASSES).with_vector(start), 0
            for batch in batches:
                for _, texts in blocks(batch, "text"):
                    sequences = class_sequences(texts, shared.value)[0]
                    local.fit(sequences, rate)
                    seen += sum(map(len, sequences))
            if seen:
                yield pa.RecordBatch.from_arrays([pa.array([seen]), pa.array([local.vector()], pa.list_(pa.float32()))], ["seen", "weights"])

        mean, seen = mean_weights(part.mapInArrow(train, "seen long, weights array<float>"))
        if seen:
            model.with_vector(mean)
    return model


def class_sequences(texts: list[bytes], vocabulary: Vocabulary) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Each text's classes with the closing one; and for all words their hash, count and each text's first."""
    words, ends, first = words_and_ends(texts)
    classes, counts = vocabulary.look_up(words, ends)
    closing = np.array([END], np.uint8)
    return [np.concatenate((classes[a:b], closing)) for a, b in zip(first[:-1], first[1:], strict=True)], words, counts, first


def read_texts(docs: DataFrame, vocabulary: Vocabulary, model: RecurrentModel) -> DataFrame:
    """One row for each of ``docs`` with what is known before rare words are looked up.

    ``frequent`` and ``n_frequent``: sum of log10(count + 1) over frequent words, and their
    number. ``model``: log10 probability without the counts of classed words; ``own``: the part
    of ``frequent`` that belongs to words with a class of their own. ``rare``: the other words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    doubles = [T.StructField(n, T.DoubleType()) for n in ("frequent", "own", "model")]
    longs = [T.StructField(n, T.LongType()) for n in ("n_tokens", "n_frequent")]
    schema = T.StructType([docs.schema["doc_id"], *doubles, *longs, T.StructField("rare", T.ArrayType(T.LongType()))])

    def measured(part: pa.RecordBatch, texts: list[bytes]) -> tuple[list[np.ndarray], list]:
        sequences, words, counts, first = class_sequences(texts, shared.value)
        weights = np.log10(counts + 1.0)
        mass = np.concatenate((np.zeros(OWN_CLASSES), np.log10(shared.value.mass), [0]))
        spans = list(zip(first[:-1], first[1:], strict=True))
        own = [weights[a:b][s[:-1] < OWN_CLASSES].sum() for (a, b), s in zip(spans, sequences, strict=True)]
        return sequences, [
            part.column(0),
            np.array([weights[a:b].sum() for a, b in spans]),
            np.array(own),
            np.array([-mass[s].sum() for s in sequences]),
            np.diff(first) + 1,
            np.array([np.count_nonzero(counts[a:b]) for a, b in spans], np.int64),
            pa.array([words[a:b][counts[a:b] == 0] for a, b in spans], pa.list_(pa.int64())),
        ]

    def scored(held: list[tuple[list[np.ndarray], list]]) -> Iterator[pa.RecordBatch]:
        likelihoods = model.log_likelihoods([s for sequences, _ in held for s in sequences]) / np.log(10)
        at = 0
        for sequences, columns in held:
            columns[3] = columns[3] + likelihoods[at : at + len(sequences)]
            at += len(sequences)
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], schema.names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, tokens = [], 0
        for batch in batches:
            for part, texts in blocks(batch, "text"):
                held.append(measured(part, texts))
                tokens += sum(map(len, held[-1][0]))
                if tokens > TOKENS_AT_ONCE:
                    yield from scored(held)
                    held, tokens = [], 0
        yield from scored(held)

    return docs.select("doc_id", "text").mapInArrow(read, schema)


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``.

    Learns from the rows where ``learn`` holds. The end of a text counts as a token. A null
    text is empty. ``base_score`` is the log10 probability by add-one word counts, ``score`` the model's.
    """
    training = docs.where(learn)
    counts = materialize(count_words(training))
    n_texts, (n_words, n_distinct) = training.count(), counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    train_tokens = n_words + n_texts
    vocabulary = fit_vocabulary(counts)
    rows = materialize(read_texts(docs, vocabulary, fit_model(training, vocabulary)))
    rows = rows.withColumn("row", F.monotonically_increasing_id())

    rare = rows.select("row", F.explode("rare").alias("word")).join(counts, "word")
    found = rare.groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("rest"), F.count("*").alias("n_rest"))
    end_known = 1 if n_texts else 0
    types = n_distinct + end_known + 1
    rest, n_rest = F.coalesce("rest", F.lit(0.0)), F.coalesce("n_rest", F.lit(0))
    end = F.log10(F.lit(n_texts + 1.0))
    return rows.join(found, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_frequent") + n_rest + end_known).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("frequent") + rest + end - F.col("n_tokens") * F.log10(F.lit(float(train_tokens + types)))).alias("base_score"),
        (F.col("model") + F.col("frequent") - F.col("own") + rest).alias("score"),
    )


def document_likelihoods(spark, data_dir: str) -> DataFrame:
    """Score every document with what six sevenths of them teach."""
    scored = score_texts(documents(spark, data_dir), ~held_out(7, 2))
    return scored.withColumn("held_out", held_out(7, 2))
