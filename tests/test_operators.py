"""Operators against brute-force versions on small generated inputs."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from crashlens.operators import latest_per_key, salted_inner_join, top_k_with_ties
from crashlens.operators.components import connected_components
from crashlens.functions.labels import clean_zip
from tests.conftest import normalise


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_entity = {}
    for node, entity in edges:
        find(node)
        if entity in by_entity:
            a, b = find(node), find(by_entity[entity])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_entity[entity] = node
    members = {}
    for node in parent:
        members.setdefault(find(node), []).append(node)
    return {n: min(group) for group in members.values() for n in group}


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    edges = [(rng.randint(1, 300), f"v{rng.randint(1, 200)}") for _ in range(400)]
    edges += [(1000 + i, f"chain{i}") for i in range(30)] + [(1000 + i + 1, f"chain{i}") for i in range(30)]
    df = spark.createDataFrame(edges, "crash long, vin string")
    got = {r["crash"]: r["component"] for r in connected_components(df, "crash", "vin").collect()}
    assert got == _union_find(edges)


def test_salted_join_equals_plain_join(spark):
    big_rows = [(1, 1, i) for i in range(3000)] + [(1, 2, i) for i in range(50)] + [(2, 1, 0), (None, 1, 0)]
    big = spark.createDataFrame(big_rows, "k1 long, k2 int, p int")
    small = spark.createDataFrame([(1, 1, "a"), (1, 1, "b"), (1, 2, "c"), (3, 1, "d"), (None, 1, "e")], "k1 long, k2 int, u string")
    salted = salted_inner_join(big, small, ["k1", "k2"], share=0.1, min_rows=10, target_rows_per_split=100)
    plain = big.join(small, ["k1", "k2"], "inner")
    assert normalise(salted.select(*plain.columns).collect()) == normalise(plain.collect())
    assert salted.count() == 6050


def test_latest_per_key_ignores_order_and_copies(spark):
    rows = [(1, 1, "a"), (1, 3, "c"), (1, 2, "b"), (1, 3, "c"), (2, 1, None), (None, 5, "n")]
    df = spark.createDataFrame(rows, "k long, v int, x string")
    shuffled = spark.createDataFrame(list(reversed(rows)), "k long, v int, x string").repartition(3)
    expected = [(1, 3, "c"), (2, 1, None), (None, 5, "n")]
    assert normalise(latest_per_key(df, ["k"], "v").collect()) == normalise(expected)
    assert normalise(latest_per_key(shuffled, ["k"], "v").collect()) == normalise(expected)


def test_rank_with_ties_keeps_all_tied_rows(spark):
    df = spark.createDataFrame([("a", 5), ("b", 5), ("c", 4), ("d", 3)], "m string, n long")
    got = sorted(r["m"] for r in top_k_with_ties(df, "n", 2).collect())
    assert got == ["a", "b"]
    got3 = sorted(r["m"] for r in top_k_with_ties(df, "n", 3).collect())
    assert got3 == ["a", "b", "c"]


def test_salted_join_spreads_a_hot_key(spark):
    """With a shuffled join (no broadcast, no partition merging) the hot key's rows land in many tasks."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    saved = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        big = spark.range(20000).select(F.lit(7).cast("long").alias("k"), F.col("id").alias("p"))
        small = spark.createDataFrame([(7, "x")], "k long, u string")
        joined = salted_inner_join(big, small, ["k"], share=0.5, min_rows=10, target_rows_per_split=1000)
        per_task = joined.withColumn("task", F.spark_partition_id()).groupBy("task").count().collect()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert sum(r["count"] for r in per_task) == 20000
    assert len(per_task) > 1


def test_long_chain_settles_in_logarithmic_rounds(spark):
    n = 256
    edges = [(i, f"link{i}") for i in range(n)] + [(i + 1, f"link{i}") for i in range(n)]
    df = spark.createDataFrame(edges, "crash long, vin string")
    labels = connected_components(df, "crash", "vin", max_iterations=2 * int(math.log2(n)) + 2)
    assert {r["component"] for r in labels.collect()} == {0}


def test_person_unit_facts_with_split_hot_keys_equal_plain_join(spark, sf001):
    from crashlens.plans.facts import person_unit_facts
    from crashlens.sources.tables import read_table

    persons, units = read_table(spark, sf001, "crash_persons"), read_table(spark, sf001, "crash_units")
    salted = person_unit_facts(persons, units, hot_share=0.001, target_rows_per_split=50)
    plain = persons.join(units.select("CRASH_ID", "UNIT_NBR", "REPORTED_AT", F.col("DEATH_CNT").alias("UNIT_DEATH_CNT")), ["CRASH_ID", "UNIT_NBR"])
    key = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR", "REPORTED_AT", "UNIT_DEATH_CNT"]
    assert salted.groupBy(*key).count().exceptAll(plain.groupBy(*key).count()).count() == 0
    assert salted.count() == plain.count()


def test_components_with_a_hot_entity(spark):
    edges = [(i, "hot") for i in range(1, 3000)] + [(5000, "x"), (5001, "x"), (6000, "y")]
    df = spark.createDataFrame(edges, "crash long, vin string")
    got = {r["crash"]: r["component"] for r in connected_components(df, "crash", "vin", hot_share=0.01).collect()}
    assert got == _union_find(edges)


def test_clean_zip_takes_nothing_after_the_digits(spark):
    """Line separators after the digits are made up for this test."""
    zips = ["78701", " 78701", "78701-1234", "78701\u0085", "78701\u2028", "78701-1234\u2028", "7870", None]
    rows = spark.createDataFrame([(z,) for z in zips], "z string").select(clean_zip("z"))
    found = [r[0] for r in rows.collect()]
    assert found[:3] == ["78701"] * 3 and all(z in ("78701", None) for z in found) and found[6:] == [None, None]
