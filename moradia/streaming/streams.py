"""Streaming jobs: payments and beneficiary registrations cleaned as they arrive,
and paid-payments-by-stage totals kept current.

Sources are folders where new Parquet files land (or a single table file).
Each query keeps its progress in a checkpoint folder: file sinks commit every
micro-batch exactly once, and the totals are published per micro-batch id, so
a restart after a stop neither loses nor repeats rows. Late rows are treated
like any other. Only ``stream_unique_payments`` forgets: by the time of arrival.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from moradia.operators import cleaning
from moradia.operators.joins import BROADCAST_ROW_LIMIT, SALT, is_bounded, project_start_dates, repeated_per_salt
from moradia.functions.ratios import ratio_or_null
from moradia.rules import PAYMENT_PAID
from moradia.schemas import BENEFICIARIOS, PAGAMENTOS
from moradia.session import new_run_dir
from moradia.sources.tables import path_exists, read_raw, remove_own_folder


# Files of one micro-batch at most, so that a backlog is worked off in steps.
MAX_FILES_PER_TRIGGER = 1000


def table_stream_path(folder: str, name: str) -> str:
    """Source path that streams table ``name`` of ``folder``, file or dataset folder.

    The file source needs a folder or a glob; a one-name brace glob matches
    the table exactly in both layouts.
    """
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"


def read_arrivals(spark: SparkSession, source: str, schema, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Stream the Parquet files arriving under ``source``, oldest first, so many files per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)


def _to_files(df: DataFrame, output: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_clean_payments(
    spark: SparkSession,
    payments: DataFrame,
    projetos: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    broadcast_rows: int = BROADCAST_ROW_LIMIT,
) -> StreamingQuery:
    """Clean streamed payments and append them to ``output``.

    Each micro-batch is joined to the project start dates (a stream-static
    left join, so unmatched payments are kept and repeated project rows
    repeat the payment) and labelled like the batch cleaning job. The start
    dates are prepared once and kept on the executors: broadcast while they
    have at most ``broadcast_rows`` rows (no shuffle at all), otherwise
    hash-partitioned, so a micro-batch shuffles only its own payments instead
    of the whole project table. Which projects will be hot is unknown while
    payments arrive, so each start date is kept once per salt and the payments
    of every project, and those without one, spread over several tasks. Call ``unpersist()`` on
    ``query.start_dates`` once the query has stopped.
    """
    starts = project_start_dates(projetos)
    if is_bounded(starts, broadcast_rows):
        kept = starts.persist()
        lookup = F.broadcast(kept)
    else:
        kept = lookup = repeated_per_salt(starts).repartition("id_projeto", SALT).persist()
    query = _to_files(cleaning.attach_start_dates(payments, lookup), output, checkpoint, available_now)
    query.start_dates = kept
    return query


def stream_beneficiary_checks(
    spark: SparkSession,
    beneficiaries: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Validate streamed beneficiary registrations and append them to ``output``."""
    return _to_files(cleaning.clean_beneficiaries(beneficiaries), output, checkpoint, available_now)


# How long a payment is remembered after it arrived.
REMEMBERED = dt.timedelta(days=7)


def stream_unique_payments(
    payments: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    remembered: dt.timedelta = REMEMBERED,
    arrival: Column | None = None,
) -> StreamingQuery:
    """Append streamed payments to ``output``, without those that arrive again.

    A payment is dropped if a row equal in every column (null equals null) was
    passed on within ``remembered``. Time is that of arrival, ``arrival`` if
    given, else when the row is read, so payments with old or invalid dates are
    never late. Spark keeps each payment in its state until the watermark has
    passed: half of ``remembered`` for the watermark and half for the state. It
    forgets in the micro-batch after the first arrivals past that time, so the
    first one after a long pause is still compared with what came before. A
    restart goes on from the checkpoint, with no row lost or written twice.
    """
    half = f"{int(remembered.total_seconds() * 1000) // 2} milliseconds"
    at = F.current_timestamp() if arrival is None else arrival
    seen = payments.withColumn("_arrival", at).withWatermark("_arrival", half)
    columns = [c for c in seen.columns if c != "_arrival"]
    return _to_files(seen.dropDuplicatesWithinWatermark(columns).drop("_arrival"), output, checkpoint, available_now)


def stream_payments_by_stage(
    spark: SparkSession,
    payments: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    keep: int = 2,
) -> StreamingQuery:
    """Keep paid-payments-by-stage totals current in ``output``.

    The running count and sums live in the state store (one row per stage);
    after each micro-batch the complete totals are written to
    ``output/batch_id=<n>``. Replaying a batch after a restart rewrites the
    same folder with the same totals, so no row is counted twice. Of the
    folders this query has written since it started, only the latest ``keep``
    stay; older ones are superseded and removed.
    """
    totals = (
        payments.where(F.col("status_pagamento") == PAYMENT_PAID)
        .groupBy("etapa")
        .agg(
            F.count(F.lit(1)).alias("total_pagamentos_pago"),
            F.sum("valor_pago").alias("soma_valores_pg"),
            F.count("valor_pago").alias("valores"),
        )
    )

    written: list[str] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        folder = f"{output.rstrip('/')}/batch_id={batch_id}"
        # One file; unlike coalesce, this leaves the totals' own tasks as many as they are.
        batch.repartition(1).write.mode("overwrite").parquet(folder)
        if folder not in written:
            written.append(folder)
        while len(written) > keep:
            remove_own_folder(spark, written.pop(0))

    writer = totals.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


STAGE_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("etapa", T.StringType()),
        T.StructField("total_pagamentos_pago", T.LongType()),
        T.StructField("soma_valores_pg", T.DecimalType(28, 2)),
        T.StructField("ticket_med", T.DoubleType()),
    ]
)


_PUBLISHED_SCHEMA = "etapa string, total_pagamentos_pago long, soma_valores_pg decimal(28,2), valores long, batch_id long"


def read_sink(spark: SparkSession, output: str, schema: T.StructType) -> DataFrame:
    """Rows a file sink has committed to ``output``; none yet if nothing has arrived."""
    if not path_exists(spark, output):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(output)


def latest_stage_totals(spark: SparkSession, output: str) -> DataFrame:
    """The most recently published paid-payments-by-stage totals (none before the first batch)."""
    if not path_exists(spark, output):
        return spark.createDataFrame([], STAGE_TOTALS_SCHEMA)
    published = spark.read.schema(_PUBLISHED_SCHEMA).parquet(output)
    latest = published.agg(F.max("batch_id")).scalar()
    return published.where(F.col("batch_id") == latest).select(
        "etapa",
        "total_pagamentos_pago",
        "soma_valores_pg",
        ratio_or_null("soma_valores_pg", "valores").alias("ticket_med"),
    )


# ---------------------------------------------------------------- named jobs over a folder


def stream_clean_payments_job(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the payments of ``folder`` through cleaning; returns the appended rows."""
    run = new_run_dir(spark, "stream_clean_payments")
    payments = read_arrivals(spark, table_stream_path(folder, "pagamentos"), PAGAMENTOS)
    projetos = read_raw(spark, folder, "projetos")
    schema = cleaning.attach_start_dates(payments, project_start_dates(projetos)).schema
    query = stream_clean_payments(spark, payments, projetos, f"{run}/output", f"{run}/checkpoint")
    try:
        query.awaitTermination()
    finally:
        query.start_dates.unpersist()
    return read_sink(spark, f"{run}/output", schema)


def stream_beneficiary_checks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the beneficiaries of ``folder`` through the checks; returns the appended rows."""
    run = new_run_dir(spark, "stream_beneficiary_checks")
    beneficiaries = read_arrivals(spark, table_stream_path(folder, "beneficiarios"), BENEFICIARIOS)
    query = stream_beneficiary_checks(spark, beneficiaries, f"{run}/output", f"{run}/checkpoint")
    query.awaitTermination()
    return read_sink(spark, f"{run}/output", cleaning.clean_beneficiaries(beneficiaries).schema)


def stream_payments_by_stage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the payments of ``folder`` into running stage totals; returns the last totals."""
    run = new_run_dir(spark, "stream_payments_by_stage")
    payments = read_arrivals(spark, table_stream_path(folder, "pagamentos"), PAGAMENTOS)
    query = stream_payments_by_stage(spark, payments, f"{run}/output", f"{run}/checkpoint")
    query.awaitTermination()
    return latest_stage_totals(spark, f"{run}/output")


def stream_unique_payments_job(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the payments of ``folder`` without repeats; returns the appended rows."""
    run = new_run_dir(spark, "stream_unique_payments")
    payments = read_arrivals(spark, table_stream_path(folder, "pagamentos"), PAGAMENTOS)
    stream_unique_payments(payments, f"{run}/output", f"{run}/checkpoint").awaitTermination()
    return read_sink(spark, f"{run}/output", PAGAMENTOS)
