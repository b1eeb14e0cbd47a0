"""Streaming jobs give the batch results and resume without losing or repeating rows."""

from pyspark.sql import functions as F

from moradia.operators import cleaning
from moradia.plans import reports
from moradia.schemas import BENEFICIARIOS, PAGAMENTOS
from moradia.sources.tables import read_table
from moradia.streaming import streams


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def land(df, folder, parts):
    """Write ``df`` as ``parts`` separate arrivals (one file each) into ``folder``."""
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    for i in range(parts):
        df.where(bucket == i).coalesce(1).write.mode("append").parquet(folder)


def test_payments_stream_resumes_without_loss_or_repeats(spark, sf0001, scratch):
    pagamentos = read_table(spark, sf0001, "pagamentos")
    projetos = read_table(spark, sf0001, "projetos")
    first, rest = pagamentos.randomSplit([0.5, 0.5], seed=7)
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    land(first, landing, 3)
    payments = streams.read_arrivals(spark, landing, PAGAMENTOS, max_files_per_trigger=1)
    for broadcast_rows in (0, 10**6):
        # First run with the shuffled lookup, the resumed run with the broadcast one.
        query = streams.stream_clean_payments(spark, payments, projetos, out, ckpt, broadcast_rows=broadcast_rows)
        query.awaitTermination()
        query.start_dates.unpersist()
        land(rest, landing, 2)
        rest = rest.limit(0)
        payments = streams.read_arrivals(spark, landing, PAGAMENTOS, max_files_per_trigger=1)
    assert rows(spark.read.parquet(out)) == rows(cleaning.clean_payments(pagamentos, projetos))


def test_stage_totals_stream_equals_batch(spark, sf0001, scratch):
    pagamentos = read_table(spark, sf0001, "pagamentos")
    first, rest = pagamentos.randomSplit([0.3, 0.7], seed=3)
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    land(first, landing, 2)
    for _ in range(2):
        payments = streams.read_arrivals(spark, landing, PAGAMENTOS, max_files_per_trigger=1)
        streams.stream_payments_by_stage(spark, payments, out, ckpt).awaitTermination()
        land(rest, landing, 2)
        rest = rest.limit(0)
    import os

    assert len([d for d in os.listdir(out) if d.startswith("batch_id=")]) <= 2 + 2
    got = rows(streams.latest_stage_totals(spark, out))
    expected = rows(reports.payments_by_stage(pagamentos))
    assert [r[:3] for r in got] == [r[:3] for r in expected]
    assert all(abs((a[3] or 0) - (b[3] or 0)) < 1e-6 for a, b in zip(got, expected))


def test_beneficiary_stream_equals_batch(spark, sf0001, scratch):
    beneficiarios = read_table(spark, sf0001, "beneficiarios")
    landing = f"{scratch}/landing"
    land(beneficiarios, landing, 3)
    arrivals = streams.read_arrivals(spark, landing, BENEFICIARIOS)
    streams.stream_beneficiary_checks(spark, arrivals, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    assert rows(spark.read.parquet(f"{scratch}/out")) == rows(cleaning.clean_beneficiaries(beneficiarios))


def test_streams_over_an_empty_landing_folder_give_no_rows(spark, sf0001, scratch):
    import os

    landing = f"{scratch}/landing"
    os.makedirs(landing)
    payments = streams.read_arrivals(spark, landing, PAGAMENTOS)
    projetos = read_table(spark, sf0001, "projetos")
    query = streams.stream_clean_payments(spark, payments, projetos, f"{scratch}/a", f"{scratch}/ca")
    query.awaitTermination()
    query.start_dates.unpersist()
    assert streams.read_sink(spark, f"{scratch}/a", PAGAMENTOS).count() == 0
    payments = streams.read_arrivals(spark, landing, PAGAMENTOS)
    streams.stream_payments_by_stage(spark, payments, f"{scratch}/b", f"{scratch}/cb").awaitTermination()
    totals = streams.latest_stage_totals(spark, f"{scratch}/b")
    assert totals.count() == 0
    assert totals.columns == reports.payments_by_stage(read_table(spark, sf0001, "pagamentos")).columns


def test_payments_of_one_project_reach_several_tasks(spark, sf0001, scratch, request):
    # Small tables would be broadcast, and small partitions merged.
    for name, value in (("spark.sql.autoBroadcastJoinThreshold", "-1"), ("spark.sql.adaptive.coalescePartitions.enabled", "false")):
        before = spark.conf.get(name)
        spark.conf.set(name, value)
        request.addfinalizer(lambda name=name, before=before: spark.conf.set(name, before))
    pagamentos = read_table(spark, sf0001, "pagamentos").where("id_projeto = 17 OR id_projeto IS NULL")
    projetos = read_table(spark, sf0001, "projetos")
    pagamentos.write.parquet(f"{scratch}/landing")
    payments = streams.read_arrivals(spark, f"{scratch}/landing", PAGAMENTOS)
    query = streams.stream_clean_payments(spark, payments, projetos, f"{scratch}/out", f"{scratch}/ckpt", broadcast_rows=0)
    query.awaitTermination()
    query.start_dates.unpersist()
    written = spark.read.parquet(f"{scratch}/out")
    assert written.where("id_projeto = 17").select(F.input_file_name()).distinct().count() > 1
    assert rows(written) == rows(cleaning.clean_payments(pagamentos, projetos))


def test_repeated_payments_are_dropped_and_forgotten_after_a_week(spark, scratch):
    """Payments made up for the test, in one file for each day on which some arrive."""
    import os
    from pathlib import Path

    def arrive(day, *payments):
        folder = f"{scratch}/day{day}"
        spark.createDataFrame([(*p, None, "junk", None) for p in payments], PAGAMENTOS).coalesce(1).write.parquet(folder)
        part = next(Path(folder).glob("part-*.parquet"))
        os.utime(part, (day * 86_400, day * 86_400))
        os.makedirs(f"{scratch}/landing", exist_ok=True)
        part.rename(f"{scratch}/landing/{day}.parquet")

    def passed_on():
        arrivals = streams.read_arrivals(spark, f"{scratch}/landing", PAGAMENTOS, max_files_per_trigger=1)
        streams.stream_unique_payments(
            arrivals, f"{scratch}/out", f"{scratch}/ckpt", arrival=F.col("_metadata.file_modification_time")
        ).awaitTermination()
        return sorted(r.id_pagamento or 0 for r in spark.read.parquet(f"{scratch}/out").collect())

    arrive(1, (1, 5, "a"), (1, 5, "a"), (None, 5, None), (None, 5, None))
    arrive(2, (1, 5, "b"), (2, 5, "a"))
    assert passed_on() == [0, 1, 1, 2]
    # After a stop, the same payments are still known.
    arrive(6, (1, 5, "a"), (None, 5, None), (3, 5, "a"))
    assert passed_on() == [0, 1, 1, 2, 3]
    arrive(9, (4, 5, "a"))
    assert passed_on() == [0, 1, 1, 2, 3, 4]
    arrive(10, (1, 5, "a"), (3, 5, "a"))
    assert passed_on() == [0, 1, 1, 1, 2, 3, 4]
