"""Running totals, medians and export differences against plain Python, on values made up for the tests."""

import random
import statistics
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from moradia.operators import medians as medians_module
from moradia.operators.medians import medians
from moradia.operators.running import with_running_total
from moradia.plans.exports import diff_exports


def test_running_total_over_many_tasks(spark):
    rng = random.Random(3)
    rows = [(rng.choice([None, *range(200)]), Decimal(rng.choice([1, 5, 10**17, rng.randint(1, 10**9)])) / 100) for _ in range(3000)]
    df = spark.createDataFrame(rows, "id long, v decimal(18,2)").repartition(5)
    found = with_running_total(df, "v", [F.col("id").asc_nulls_first(), F.col("v")], "total").collect()
    total, expected = Decimal(0), []
    for i, v in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1])):
        total += v
        expected.append((i, v, total))
    assert sorted(map(tuple, found), key=lambda r: r[2]) == expected


def test_running_total_of_nothing(spark):
    assert with_running_total(spark.createDataFrame([], "id long, v decimal(18,2)"), "v", [F.col("id")], "total").collect() == []


@pytest.mark.parametrize("small", [True, False])
def test_medians_are_exact(spark, monkeypatch, small):
    monkeypatch.setattr(medians_module, "is_bounded", lambda df: small)
    rng = random.Random(8)
    groups = {(None, True): 1, ("a", True): 2, ("a", False): 9999, ("b", None): 20_000, ("c", True): 777, ("d", True): 4}
    rows = [(*k, float(rng.choice([1, 1, 2, rng.randint(1, 10**6)]))) for k, n in groups.items() for _ in range(n)]
    df = spark.createDataFrame(rows, "k string, big boolean, v double").repartition(7)
    found = {(r.k, r.big): r.m for r in medians(df, ["k", "big"], "v", "m").collect()}
    assert found == {k: statistics.median(v for *own, v in rows if tuple(own) == k) for k in groups}


@pytest.mark.parametrize("ranges", [1, 10, 100_000])
def test_differences_of_two_exports(spark, ranges):
    schema = "id long, a string, b decimal(10,2), c int"
    before = [(-5, "x", Decimal("1.50"), 1), (1, None, None, None), (2, "x", None, 3), (3, "y", Decimal(2), 3), (10**12, "gone", None, None)]
    after = [(-5, "x", Decimal("1.50"), 1), (1, None, None, None), (2, None, Decimal("0.10"), 3), (3, "Y", Decimal(2), None), (7, None, None, None)]
    found = diff_exports(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema), "id", ranges)
    assert found.columns == ["id", "tipo", "coluna", "antes", "depois"]
    changes = {
        (2, "alterado", "a", "x", None), (2, "alterado", "b", None, "0.10"), (3, "alterado", "a", "y", "Y"), (3, "alterado", "c", "3", None),
        (7, "novo", None, None, None), (10**12, "removido", None, None, None),
    }
    assert set(map(tuple, found.collect())) == changes and found.count() == len(changes)
    back = diff_exports(spark.createDataFrame(after, schema), spark.createDataFrame(before, schema), "id", ranges)
    kinds = {"alterado": "alterado", "novo": "removido", "removido": "novo"}
    assert {(r[0], kinds[r[1]], r[2], r[4], r[3]) for r in back.collect()} == changes


def test_equal_and_empty_exports_do_not_differ(spark):
    df = spark.range(1000).selectExpr("id", "id % 7 AS a")
    assert diff_exports(df, df.repartition(3), "id").collect() == []
    assert diff_exports(df.limit(0), df.limit(0), "id").collect() == []
