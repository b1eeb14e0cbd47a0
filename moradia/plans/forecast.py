"""Forecast of the money to be paid, for the cash plan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moradia.functions.dates import to_date_column
from moradia.operators.joins import lookup_join
from moradia.rules import PAYMENT_PAID
from moradia.session import new_run_dir

# Past years from which the usual course of a year is taken.
PATTERN_YEARS = 5


def monthly_paid(pagamentos: DataFrame, projetos: DataFrame) -> DataFrame:
    """Money paid per ``programa`` and month, ``mes``, by payments with a valid date.

    A project whose rows name several programmes counts for the first of them by
    code point. Payments are added up by project before they meet their programme.
    """
    programme = projetos.where("id_projeto IS NOT NULL").groupBy("id_projeto").agg(F.min("programa").alias("programa"))
    paid = (
        pagamentos.where((F.col("status_pagamento") == PAYMENT_PAID) & F.col("valor_pago").isNotNull())
        .select("id_projeto", F.trunc(to_date_column(pagamentos, "dt_pagamento"), "month").alias("mes"), "valor_pago")
        .where("mes IS NOT NULL")
    )
    by_project = paid.groupBy("id_projeto", "mes").agg(F.sum("valor_pago").alias("pago"))
    return lookup_join(by_project, programme, "id_projeto").groupBy("programa", "mes").agg(F.sum("pago").cast("decimal(28,2)").alias("pago"))


def payment_forecast(pagamentos: DataFrame, projetos: DataFrame, start: dt.date) -> DataFrame:
    """Forecast per programme for the twelve months from ``start``, the first day of a month, beside what was paid.

    A programme is expected to pay as much as in the twelve months before
    ``start``, spread over the year as all programmes together usually spread it:
    each month has its mean share of the five years before. Single large
    payments make one programme's months too uneven to repeat. Only payments
    before ``start`` are learned from; programmes without any are left out, and
    those without one in the last twelve months are expected to pay nothing.
    """
    spark = pagamentos.sparkSession
    path = f"{new_run_dir(spark, 'payment_forecast')}/months"
    monthly_paid(pagamentos, projetos).write.parquet(path)
    # Months from ``start``: 0 to 11 are forecast, those below 0 are past.
    months = spark.read.parquet(path).withColumn("_at", F.months_between("mes", F.lit(start)).cast("int"))
    past = months.where("_at < 0")

    # At most one row per month of the pattern's years.
    totals = past.where(F.col("_at") >= -12 * PATTERN_YEARS).groupBy("_at").agg(F.sum("pago").cast("double").alias("pago"))
    years = totals.groupBy(F.floor(F.col("_at") / 12).alias("_year")).agg(F.sum("pago").alias("_total")).where("_total > 0")
    shares = totals.withColumn("_year", F.floor(F.col("_at") / 12)).join(F.broadcast(years), "_year")
    pattern = shares.groupBy(F.pmod("_at", F.lit(12)).alias("_at")).agg(F.sum(F.col("pago") / F.col("_total")).alias("_sum"))
    pattern = pattern.select("_at", (F.col("_sum") / F.sum("_sum").over(Window.partitionBy())).alias("_share"))

    level = past.groupBy("programa").agg(F.sum(F.when(F.col("_at") >= -12, F.col("pago")).otherwise(0)).cast("double").alias("_level"))
    ahead = level.withColumn("_at", F.explode(F.sequence(F.lit(0), F.lit(11)))).join(F.broadcast(pattern), "_at", "left")
    expected = ahead.select("programa", "_at", (F.col("_level") * F.coalesce("_share", F.lit(0.0))).alias("previsto"), F.lit(0).cast("decimal(28,2)").alias("pago"))
    paid = months.where("_at BETWEEN 0 AND 11").select("programa", "_at", F.lit(None).cast("double").alias("previsto"), "pago")
    return (
        expected.unionByName(paid)
        .groupBy("programa", "_at")
        .agg(F.max("previsto").alias("previsto"), F.sum("pago").cast("decimal(28,2)").alias("pago"))
        .where("previsto IS NOT NULL")
        .select("programa", F.add_months(F.lit(start), F.col("_at")).alias("mes"), "previsto", "pago")
    )
