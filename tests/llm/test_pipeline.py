"""The whole pipeline on a small corpus with null, empty, repeated and very long texts."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from crashlens.llm import packing
from crashlens.llm.word_ids import WordIds


def _corpus() -> list[tuple]:
    """Made-up prose, junk, copies and a made-up password."""
    rng = random.Random(6)
    words = ["".join(rng.choices("aeioutnsr", k=rng.randint(2, 9))) for _ in range(3000)]
    prose = [" ".join(rng.choices(words, k=rng.randint(60, 300))) + "." for _ in range(160)]
    junk = [" ".join("$#" * rng.randint(1, 4) for _ in range(50)) for _ in range(60)]
    long = " ".join(rng.choices(words, k=200_000))
    odd = [None, "", prose[0], prose[1] + " " + words[0], long, "password = hunter22 " + prose[2] + prose[3]]
    texts = [*prose, *junk, *odd]
    rows = [(i, t, None if i % 9 == 0 else "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return [*rows, rows[5], rows[5]]


def test_pipeline_returns_the_ids_of_what_it_keeps(spark, tmp_path):
    rows = _corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 160), 0) for i in range(220)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).toPandas().sort_values(["doc_id", "piece"])
    kept = set(pieces["doc_id"])
    assert len(kept & set(range(160))) > 140 and len(kept & set(range(160, 220))) < 6
    assert not {222, 223} & kept and (pieces["length"] == pieces["ids"].map(len)).all()
    assert not pieces.duplicated(["doc_id", "piece"]).any() and not pieces.duplicated(["sequence_id", "offset"]).any()
    (expected,) = WordIds.of(packing.tokenizer_path()).encode([rows[7][1].encode()])
    assert pieces[pieces["doc_id"] == 7]["ids"].iloc[0].tolist() == [*np.frombuffer(expected, "<u4").tolist(), packing.END_ID]


def test_pipeline_on_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
