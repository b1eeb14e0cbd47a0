"""A sample of documents whose tokens follow target shares of source, language and topic."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moradia.llm.text import word_count
from moradia.llm.topics import nearest_topic, topic_centres, word_vector, word_weights
from moradia.session import new_run_dir

DIMENSIONS = ("source", "lang", "topic")
# Up to this many combinations of values are raked in memory; more are raked by Spark, with the same result.
COMBINATIONS_IN_MEMORY = 100_000
ROUNDS = 500


def target_shares(cells: DataFrame, name: str, given: dict[str, float], exponent: float) -> DataFrame:
    """The share of tokens that each value of the dimension ``name`` shall have, as ``name`` and ``goal``.

    These are the ``given`` ones, with 0 for all other values. If none of them
    occurs, they are the present ones raised to ``exponent``: below 1, small
    values gain.
    """
    present = cells.groupBy(name).agg(F.sum("tokens").cast("double").alias("goal"))
    if given:
        table = cells.sparkSession.createDataFrame([(value, float(share)) for value, share in given.items()], f"{name} string, goal double")
        shares = present.select(name).join(table, name, "left").fillna(0.0, ["goal"])
        total = shares.agg(F.sum("goal")).first()[0]
        if total:
            return shares.withColumn("goal", F.col("goal") / total)
    raised = present.withColumn("goal", F.pow("goal", F.lit(exponent)))
    return raised.withColumn("goal", F.col("goal") / ((raised.agg(F.sum("goal")).first()[0]) or 1.0))


def rake(cells: pd.DataFrame, targets: dict[str, pd.Series], keep: float) -> np.ndarray:
    """The probability of each cell at which sampled tokens meet the ``targets``.

    Iterative proportional fitting: scales the cells' tokens to the shares of
    each dimension in turn until they hold in all. No cell can give more than it
    has; where targets ask for more, the other cells fill the total of
    ``keep`` of all tokens.
    """
    have = cells["tokens"].to_numpy(float)
    wanted, total = have * keep, have.sum() * keep
    groups = [(pd.Categorical(cells[name], targets[name].index).codes, targets[name].to_numpy() * total) for name in targets]
    for _ in range(ROUNDS):
        before = wanted
        for codes, goal in groups:
            sums = np.bincount(codes, wanted, minlength=len(goal))
            wanted = np.minimum(wanted * np.divide(goal, sums, out=np.zeros(len(goal)), where=sums > 0)[codes], have)
        if np.abs(wanted - before).max(initial=0) <= 1e-9 * total:
            break
    return np.divide(wanted, have, out=np.full(len(have), keep), where=have > 0)


def rake_by_joins(cells: DataFrame, targets: dict[str, DataFrame], keep: float) -> DataFrame:
    """``cells`` with their ``probability`` as ``rake`` finds it, by one aggregate and join for each dimension and round.

    Each step is written to the shared folder, so that the next one starts from its result.
    """
    spark, path = cells.sparkSession, new_run_dir(cells.sparkSession, "raking")
    total = (cells.agg(F.sum("tokens")).first()[0] or 0) * keep
    wanted = cells.withColumn("wanted", F.col("tokens") * F.lit(float(keep)))
    for number in range(ROUNDS):
        wanted = wanted.withColumn("before", F.col("wanted"))
        for name, goals in targets.items():
            sums = wanted.groupBy(name).agg(F.sum("wanted").alias("sum")).join(goals, name)
            factor = F.when(F.col("sum") > 0, F.col("goal") * total / F.col("sum")).otherwise(0.0)
            scaled = wanted.join(sums.select(name, factor.alias("factor")), name)
            scaled = scaled.withColumn("wanted", F.least(F.col("wanted") * F.col("factor"), F.col("tokens").cast("double")))
            scaled.drop("factor").write.parquet(f"{path}/{number}-{name}")
            wanted = spark.read.parquet(f"{path}/{number}-{name}")
        if (wanted.agg(F.max(F.abs(F.col("wanted") - F.col("before")))).first()[0] or 0) <= 1e-9 * total:
            break
        wanted = wanted.drop("before")
    return wanted.select(*cells.columns, F.when(F.col("tokens") > 0, F.col("wanted") / F.col("tokens")).otherwise(float(keep)).alias("probability"))


def mix_sources(
    documents: DataFrame,
    targets: dict[str, dict[str, float]] | None = None,
    keep: float = 0.5,
    exponent: float = 0.8,
    seed: int = 17,
) -> DataFrame:
    """One row per document: ``doc_id``, its source, lang and topic, ``n_tokens``, ``probability`` and ``sampled``.

    ``documents`` has ``doc_id``, ``text``, ``source`` and ``lang``, and may have
    ``topic``; other columns are not read. Without a ``topic``, texts with
    similar words are one topic, named by a number. ``targets`` gives shares of tokens by dimension and
    value; for dimensions without targets the present shares are evened out by
    ``exponent``. About ``keep`` of all tokens are sampled. Null values are the
    value '(none)'; every value has its own share, however rare. Whether a
    document is sampled depends on its id and ``seed`` alone, so repeated rows
    and reruns agree. Texts without words are sampled at the rate of their cell.
    """
    spark = documents.sparkSession
    path = new_run_dir(spark, "source-mixing")
    named = [F.coalesce(F.col(c).cast("string"), F.lit("(none)")).alias(c) for c in DIMENSIONS if c in documents.columns]
    columns = [F.col("doc_id").cast("long"), *named, word_count(F.col("text")).alias("n_tokens")]
    if "topic" not in documents.columns:
        columns.append(word_vector(F.col("text"), word_weights(documents)).alias("vector"))
    # Written once, as every later step needs these columns but not the texts.
    documents.select(*columns).write.parquet(f"{path}/documents")
    described = spark.read.parquet(f"{path}/documents")
    if "topic" not in documents.columns:
        described = described.withColumn("topic", nearest_topic(F.col("vector"), topic_centres(described))).drop("vector")
    described.groupBy(*DIMENSIONS).agg(F.sum("n_tokens").alias("tokens")).write.parquet(f"{path}/combinations")
    combinations = spark.read.schema("source string, lang string, topic string, tokens long").parquet(f"{path}/combinations")
    # Topics mostly lie within one language. Where their shares contradict each other, the later ones hold.
    goals = {name: target_shares(combinations, name, (targets or {}).get(name, {}), exponent) for name in reversed(DIMENSIONS)}
    if combinations.count() <= COMBINATIONS_IN_MEMORY:
        cells = combinations.toPandas()
        cells["probability"] = rake(cells, {name: goal.toPandas().set_index(name)["goal"] for name, goal in goals.items()}, keep)
        rows = [tuple(row) for row in cells[[*DIMENSIONS, "probability"]].itertuples(index=False)]
        rates = F.broadcast(spark.createDataFrame(rows, "source string, lang string, topic string, probability double"))
    else:
        rates = rake_by_joins(combinations, goals, keep).drop("tokens")
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return described.join(rates, list(DIMENSIONS)).select(
        "doc_id", *DIMENSIONS, "n_tokens", "probability", (draw < F.col("probability")).alias("sampled")
    )
