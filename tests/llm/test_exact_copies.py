"""Exact copies against grouping by text, with odd rows and any number of runs."""

from __future__ import annotations

import hashlib

import pytest

from crashlens.llm import exact_copies


def _rows() -> list[tuple]:
    texts = ["one", "two", None, "", "One", "one ", "x" * 2_000_000, "x" * 2_000_000, "é", "é"]
    many = [f"text {i % 40}" for i in range(400)] + ["the same"] * 300
    return [(i, t, None, "clash") for i, t in enumerate([*texts, *many])]


@pytest.fixture(params=[20, 10_000])
def batch_rows(spark, request):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, request.param)
    yield request.param
    spark.conf.set(setting, before)


@pytest.mark.parametrize("partitions,large", [(1, 1000), (7, 0), (40, 3)])
def test_groups_match_grouping_by_text(spark, monkeypatch, batch_rows, partitions, large):
    monkeypatch.setattr(exact_copies, "LARGE_GROUPS", large)
    docs = spark.createDataFrame(_rows(), "doc_id long, text string, row string, digest string").repartition(partitions)
    groups: dict[str, list[int]] = {}
    for i, text, *_ in _rows():
        groups.setdefault(text or "", []).append(i)
    expected = {
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    }
    found = [tuple(r) for r in exact_copies.copy_groups(docs).collect()]
    assert set(found) == expected and len(found) == len(expected)
    assert exact_copies.without_copies(docs).count() == len(groups)


def test_one_of_repeated_rows_stays(spark):
    docs = spark.createDataFrame([(1, "a"), (3, "a"), (3, "a"), (None, "a"), (None, "b"), (None, "b")], "doc_id long, text string").repartition(3)
    found = exact_copies.copy_groups(docs).collect()
    assert sorted((r.keep_id or 0, r.group_size) for r in found if r.kept) == [(0, 2), (3, 4)] and len(found) == 6
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_groups_of_one_size_are_chosen_alike_in_any_order(spark):
    groups = [(bytes([i]), 1, 1 + (i == 7)) for i in range(100)]
    chosen = []
    for order in (groups, groups[::-1]):
        rows = spark.createDataFrame(order, "digest binary, length int, size long").coalesce(1)
        chosen.append({bytes(r.digest) for r in exact_copies.large_groups(rows, 10).collect()})
    assert chosen[0] == chosen[1] and bytes([7]) in chosen[0]


def test_no_documents(spark):
    assert exact_copies.copy_groups(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
