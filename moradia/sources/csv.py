"""CSV edges of the portfolio: ingest of raw exports, export of cleaned tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that raw exports use for a missing value; compared exactly.
NULL_TOKENS = ("NA", "N/A", "NULL", "null", "NaN", "None")

# Charset names that Spark's CSV reader spells differently.
_CHARSET_ALIASES = {"latin1": "ISO-8859-1", "latin-1": "ISO-8859-1", "utf8": "UTF-8"}


def normalize_header(name: str) -> str:
    """Tidy one column name: strip white space, lower-case, each space to ``_``."""
    return name.strip().lower().replace(" ", "_")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`normalize_header`; the rows are untouched.

    Fails, naming them, when two columns would get the same tidy name.
    """
    tidy = [normalize_header(c) for c in df.columns]
    clashes = sorted({t for t in tidy if tidy.count(t) > 1})
    if clashes:
        originals = [c for c, t in zip(df.columns, tidy) if t in clashes]
        raise ValueError(f"columns {originals!r} all tidy to {clashes!r}")
    return df.toDF(*tidy)


def header_listing(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column of ``df``: its 1-based position and its name."""
    schema = T.StructType([T.StructField("posicao", T.LongType()), T.StructField("nome", T.StringType())])
    return spark.createDataFrame(list(enumerate(df.columns, start=1)), schema)


def _typed(c: Column, dtype: T.DataType) -> Column:
    """Cast text to ``dtype`` without failing on bad values (they become null)."""
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        # Integers written as "3.0" by some exporters still read as 3.
        as_decimal = c.try_cast("decimal(38,10)")
        integral = F.when(as_decimal == F.floor(as_decimal), as_decimal)
        return F.coalesce(c.try_cast(dtype), integral.try_cast(dtype))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        value = c.try_cast(dtype)
        return F.when(~F.isnan(value), value)
    return c.try_cast(dtype)


def one_record_per_line(spark: SparkSession, path: str, charset: str) -> bool:
    """Whether no quoted field of the CSV files holds a line break, seen by every line closing the quotes that it opens.

    The lines are read in splits, however large the files are. Encodings in
    which a quote is not one byte cannot be read so; for them the answer is no.
    """
    if charset.upper().startswith(("UTF-16", "UTF-32")):
        return False
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    encoding: str = "UTF-8",
    null_tokens: Sequence[str] = NULL_TOKENS,
    multiline: bool | None = None,
    fill_missing: bool = True,
) -> DataFrame:
    """Read CSV text with a header into ``schema``, matching columns by name.

    Every field is read as text, headers are tidied, and each declared column
    is converted on its own, so column order in the file does not matter and
    bad values become null instead of failing the job. Empty text and the
    ``null_tokens`` read as null; other text keeps its case, padding and
    accents. Columns the schema does not declare pass through as text after
    the declared ones; a declared column missing from the file is null, or
    absent if ``fill_missing`` is off.

    Fields may hold line breaks if they are quoted. Only files of one record
    per line can be split across tasks, so the lines are looked through first
    (``one_record_per_line``); ``multiline`` settles it without that pass.
    """
    charset = _CHARSET_ALIASES.get(encoding.lower(), encoding)
    if multiline is None:
        multiline = not one_record_per_line(spark, path, charset)
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("encoding", charset)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    raw = normalize_headers(raw)
    tokens = list(null_tokens)
    present = set(raw.columns)

    def text(name: str) -> Column:
        c = F.col(f"`{name}`")
        return F.when(~(c.isin(tokens) | (c == "")), c)

    declared = []
    for field in schema.fields:
        if field.name in present:
            declared.append(_typed(text(field.name), field.dataType).alias(field.name))
        elif fill_missing:
            declared.append(F.lit(None).cast(field.dataType).alias(field.name))
    extra = [text(c).alias(c) for c in raw.columns if c not in set(schema.fieldNames())]
    return raw.select(*declared, *extra)


def write_csv_table(df: DataFrame, path: str) -> str:
    """Write ``df`` as a folder of UTF-8 CSV parts with a header, replacing it.

    Dates print as ``yyyy-MM-dd``, decimals in plain notation, null as an
    empty field; quotes inside quoted fields are doubled and no padding is
    trimmed. Each task writes its own part, so the export scales with the data.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )
    return path
