"""Running totals over a whole table, without one task that sorts it all."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moradia.session import new_run_dir

_PART, _CENTS, _HIGH, _LOW = "_part", "_cents", "_high", "_low"
# Cents are summed in two halves, so that no sum of a part leaves 64 bits.
_HALF = 10**9


def with_running_total(df: DataFrame, amount: str, order: list[Column], name: str) -> DataFrame:
    """``df`` with the column ``name``: the sum of ``amount`` over all rows up to and including each one.

    ``amount`` is a decimal(18,2) without nulls and ``order`` sorts the rows; only
    identical rows may tie. Spark deals the rows to tasks by ranges of that
    order. Every task adds up its own range and writes it to the shared folder;
    then each range gets the total of those before it, one number per task.
    The one shuffle is that of the sort.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, 'running-total')}/parts"
    cents = df.withColumn(_CENTS, (F.col(amount) * 100).cast("bigint"))
    ranges = cents.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(_PART, F.spark_partition_id())
    schema = T.StructType([*df.schema.fields, T.StructField(_PART, T.IntegerType()), T.StructField(_HIGH, T.LongType()), T.StructField(_LOW, T.LongType())])
    ranges.mapInArrow(_add_up, schema).write.parquet(path)
    parts = spark.read.schema(schema).parquet(path)

    total = F.col(_HIGH).cast("decimal(28,0)") * _HALF + F.col(_LOW)
    within = (total / 100).cast("decimal(28,2)")
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    sums = parts.groupBy(_PART).agg(F.max(within).alias("_sum"))
    before = sums.select(_PART, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).cast("decimal(28,2)").alias("_before"))
    # One row per task of the sort.
    joined = parts.join(F.broadcast(before), _PART)
    return joined.select(*df.columns, (F.col("_before") + within).cast("decimal(28,2)").alias(name))


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For mapInArrow: replaces the amounts in cents by their running sum in this task, in two halves."""
    high = low = 0
    for batch in batches:
        cents = batch.column(_CENTS).to_numpy()
        highs, lows = high + np.cumsum(cents // _HALF), low + np.cumsum(cents % _HALF)
        if len(cents):
            high, low = int(highs[-1]), int(lows[-1])
        batch = batch.drop_columns([_CENTS])
        yield batch.append_column(_HIGH, pa.array(highs, pa.int64())).append_column(_LOW, pa.array(lows, pa.int64()))
