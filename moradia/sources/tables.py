"""Parquet tables of a portfolio folder."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from moradia.schemas import RAW_SCHEMAS


class Portfolio(NamedTuple):
    """The four portfolio tables, raw or cleaned."""

    municipios: DataFrame
    projetos: DataFrame
    pagamentos: DataFrame
    beneficiarios: DataFrame


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder`` (a Parquet file or dataset folder)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan.

    With ``schema`` the columns are taken by name with the declared types and
    no file footer is read while planning; without it the schema is inferred.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(folder, name))


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw portfolio table ``name`` with its declared schema."""
    return read_table(spark, folder, name, RAW_SCHEMAS[name])


def load_portfolio(spark: SparkSession, folder: str) -> Portfolio:
    """Read the four raw tables of a portfolio folder with their declared schemas."""
    return Portfolio(*(read_raw(spark, folder, name) for name in Portfolio._fields))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the cluster's file system (HDFS, S3, local)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job wrote itself earlier in the same run."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def write_table(df: DataFrame, folder: str, name: str) -> str:
    """Write ``df`` as a Parquet dataset, replacing earlier output; returns its path.

    Spark's commit protocol publishes the files only when every task has
    succeeded, so a lost executor leads to retried tasks, not partial files.
    """
    path = table_path(folder, name)
    df.write.mode("overwrite").parquet(path)
    return path
