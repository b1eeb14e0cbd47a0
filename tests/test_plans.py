"""Physical-plan checks: built-in expressions only, pruned scans, bounded broadcasts, top-k."""

from decimal import Decimal

import pytest

from moradia.plans import entrypoints


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [n for n in dir(entrypoints) if not n.startswith("_")
                                  and getattr(getattr(entrypoints, n), "__module__", "") == entrypoints.__name__])
def test_no_python_evaluation(spark, sf0001, name):
    text = plan(getattr(entrypoints, name)(spark, sf0001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    text = plan(entrypoints.payments_by_stage(spark, sf0001))
    assert "PushedFilters: [IsNotNull(status_pagamento), EqualTo(status_pagamento,Pago)]" in text
    assert "ReadSchema: struct<etapa:string,valor_pago:decimal(18,2),status_pagamento:string>" in text


def test_top_k_is_a_bounded_sort(spark, sf0001):
    assert "TakeOrderedAndProject" in plan(entrypoints.top_municipalities(spark, sf0001))


def test_municipalities_are_broadcast(spark, sf0001):
    text = plan(entrypoints.state_overview(spark, sf0001))
    assert "BroadcastHashJoin" in text


def test_beneficiaries_are_aggregated_before_the_project_join(spark, sf0001):
    df = entrypoints.beneficiary_profile(spark, sf0001)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = optimized.index("Join Inner")
    assert "Aggregate [id_projeto" in optimized[join_at:]


def test_grand_totals_are_scalar_subqueries(spark, sf0001):
    text = plan(entrypoints.modality_share(spark, sf0001))
    assert "Subquery" in text and "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_hot_projects_are_spread_when_projects_are_not_broadcast(spark, sf001, scratch):
    from moradia.operators import cleaning
    from moradia.sources.tables import read_raw, write_table

    # Payments landed as several files, as on a cluster, so the hot project's
    # shuffle partition is made of several map outputs that can be split.
    write_table(read_raw(spark, sf001, "pagamentos").repartition(8), scratch, "pagamentos")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        payments = read_raw(spark, scratch, "pagamentos")
        df = cleaning.clean_payments(payments, read_raw(spark, sf001, "projetos"), broadcast_rows=0)
        assert df.count() == cleaning.clean_payments(read_raw(spark, sf001, "pagamentos"),
                                                     read_raw(spark, sf001, "projetos")).count()
        small = cleaning.clean_payments(payments, read_raw(spark, sf001, "projetos"))
        assert "BroadcastHashJoin" in plan(small) and "_salt" not in plan(small)
        df.collect()
        final = plan(df)
        # Either the hot project's rows were spread by salt, or adaptive execution split them.
        assert "SortMergeJoin [id_projeto" in final and ("_salt" in final or "skew=true" in final)
        plain = payments.join(read_raw(spark, sf001, "projetos").select("id_projeto"), "id_projeto", "left")
        plain.collect()
        assert "SortMergeJoin(skew=true)" in plan(plain)
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


@pytest.mark.parametrize("name", ["audit_null_keys", "quality_report"])
def test_audits_shuffle_payments_only_if_start_dates_are_many(spark, sf0001, monkeypatch, name):
    assert "hashpartitioning" not in plan(getattr(entrypoints, name)(spark, sf0001))
    few = sorted(map(tuple, getattr(entrypoints, name)(spark, sf0001).collect()))
    monkeypatch.setattr(entrypoints, "is_bounded", lambda df: False)
    many = getattr(entrypoints, name)(spark, sf0001)
    assert "hashpartitioning(id_projeto" in plan(many)
    assert sorted(map(tuple, many.collect())) == few


def test_delivery_efficiency_is_one_aggregation_without_self_join(spark, sf0001):
    df = entrypoints.delivery_efficiency(spark, sf0001)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("Aggregate [") == 1
    assert optimized.count("Join ") == 1


def test_stage_view_follows_the_payment_files(spark, scratch):
    """The view reads added and replaced files; the payments are made up for the test."""
    from moradia.plans import reports
    from moradia.rules import STAGE_VIEW_NAME

    def write(mode, *amounts):
        rows = [("Estrutura", Decimal(a), "Pago") for a in amounts]
        spark.createDataFrame(rows, "etapa string, valor_pago decimal(18,2), status_pagamento string").write.mode(mode).parquet(path)

    def total():
        return [(r.etapa, r.total_pagamentos_pago, r.soma_valores_pg) for r in spark.table(STAGE_VIEW_NAME).collect()]

    path = f"{scratch}/pagamentos.parquet"
    write("overwrite", 10, 20)
    reports.publish_stage_view(spark, f"parquet.`{path}`")
    assert total() == [("Estrutura", 2, Decimal(30))]
    write("append", 5)
    assert total() == [("Estrutura", 3, Decimal(35))]
    write("overwrite", 7)
    assert total() == [("Estrutura", 1, Decimal(7))]


def test_broadcast_check_sees_a_replaced_table(spark, scratch):
    from moradia.operators.joins import is_bounded

    path = f"{scratch}/t.parquet"
    spark.range(5).write.parquet(path)
    assert is_bounded(spark.read.parquet(path), 10)
    spark.range(11).write.mode("overwrite").parquet(path)
    assert not is_bounded(spark.read.parquet(path), 10)
