"""Large groups of changed copies: the same links as brute force, without comparing all pairs."""

from __future__ import annotations

import random

import numpy as np

from crashlens.llm import near_copies

WORDS = [f"w{i}" for i in range(4000)]


def _changed_copies(n: int, changes: tuple[int, int], seed: int) -> list[str]:
    rng = random.Random(seed)
    original = rng.choices(WORDS, k=150)
    texts = [" ".join(original)]
    for _ in range(n):
        words = list(original)
        for _ in range(rng.randint(*changes)):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        texts.append(" ".join(words))
    return texts


def _components(texts: list[str]) -> list[int]:
    sets = [set(s.tolist()) for s in near_copies.shingle_sets([t.encode() for t in texts])]
    group = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            common = len(sets[a] & sets[b])
            if group[a] != group[b] and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


def test_copies_with_changes_around_the_limit(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "COMMON_SETS", 10)
    texts = _changed_copies(120, (0, 9), 3) + [" ".join(random.Random(i).choices(WORDS, k=100)) + " " + " ".join(WORDS[:60]) for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_copies.near_copy_groups(docs).collect()}
    expected = _components(texts)
    assert len(set(expected)) > 45 and found == dict(enumerate(expected))


def test_a_thousand_copies_give_a_thousand_pairs(spark, monkeypatch):
    texts = _changed_copies(1000, (1, 3), 5)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    offered, verify = [], near_copies.linked_pairs

    def counted(pairs, *rest):
        offered.append(pairs.count())
        return verify(pairs, *rest)

    monkeypatch.setattr(near_copies, "linked_pairs", counted)
    groups = near_copies.near_copy_groups(docs)
    assert groups.where("component_id = 0").count() == len(texts) and sum(offered) < 5 * len(texts)


def test_two_linked_sets_share_a_rare_shingle(spark):
    rng = np.random.default_rng(1)
    pool = rng.choice(10**6, 400, replace=False)
    for size, other in [(100, 100), (100, 125), (9, 10), (1, 1)]:
        common = -(-4 * (size + other) // 9)
        a = np.concatenate([pool[:common], pool[200 : 200 + size - common]])
        b = np.concatenate([pool[:common], pool[300 : 300 + other - common]])
        order = {v: i for i, v in enumerate(rng.permutation(pool))}
        first_a, first_b = (sorted(s, key=order.get)[: len(s) // part + 1] for s, part in ((a, 9), (b, 5)))
        assert set(first_a) & set(first_b)
