"""Jobs about the course of works: the orders in which stages are paid, and what drives their pace."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moradia.functions.dates import to_date_column
from moradia.operators.joins import broadcast_if_bounded
from moradia.plans.summaries import work_durations
from moradia.rules import ACTIVE_STATUSES, PAYMENT_PAID, STATUS_COMPLETED
from moradia.session import new_run_dir

# Share of projects that must follow an order of stages for it to be listed.
PATTERN_SHARE = Decimal("0.05")


def late_projects(projetos: DataFrame, as_of: dt.date) -> DataFrame:
    """``id_projeto`` and ``atrasado``: whether a row of the project ended after its planned date, or is open past it."""
    end = F.when(F.col("situacao") == STATUS_COMPLETED, to_date_column(projetos, "dt_conclusao_real")).when(
        F.col("situacao").isin(*ACTIVE_STATUSES), F.lit(as_of)
    )
    late = F.coalesce(to_date_column(projetos, "dt_conclusao_prevista") < end, F.lit(False))
    return projetos.where("id_projeto IS NOT NULL").groupBy("id_projeto").agg(F.max(late).alias("atrasado"))


def stage_patterns(pagamentos: DataFrame, projetos: DataFrame, as_of: dt.date, share: Decimal = PATTERN_SHARE) -> DataFrame:
    """Common orders in which stages are first paid: ``padrao``, ``projetos`` that follow it and ``percentual_atrasado`` of them.

    A project follows an order of two or more stages if it first paid them on
    strictly later days each, whatever it paid between. Patterns grow one stage
    at a time: only projects that follow a common order are tried with a
    further stage, and stages that too few projects have are left out at once.
    Each length is written to the shared folder.
    """
    spark = pagamentos.sparkSession
    folder = new_run_dir(spark, "stage_patterns")
    day = to_date_column(pagamentos, "dt_pagamento")
    paid = pagamentos.where((F.col("status_pagamento") == PAYMENT_PAID) & F.col("etapa").isNotNull() & F.col("id_projeto").isNotNull())
    first = paid.select("id_projeto", "etapa", day.alias("dia")).where("dia IS NOT NULL").groupBy("id_projeto", "etapa").agg(F.min("dia").alias("dia"))
    stages = first.groupBy("id_projeto").agg(F.collect_list(F.struct("dia", "etapa")).alias("etapas"))
    stages.join(late_projects(projetos, as_of), "id_projeto").write.parquet(f"{folder}/projects")
    projects = spark.read.parquet(f"{folder}/projects")
    least = projects.count() * share

    def common(followers: DataFrame) -> DataFrame:
        counts = followers.groupBy("padrao").agg(F.count("*").alias("projetos"), F.count_if("atrasado").alias("atrasados"))
        return counts.where(F.col("projetos") >= F.lit(least))

    # At most 1 / share stages are common.
    single = projects.select("atrasado", F.explode("etapas.etapa").alias("etapa")).select("atrasado", F.array("etapa").alias("padrao"))
    frequent = [row.padrao[0] for row in common(single).select("padrao").collect()]
    known = F.filter("etapas", lambda e: e["etapa"].isin(*frequent) if frequent else F.lit(False))
    current = projects.select("atrasado", known.alias("etapas")).select(
        "atrasado", "etapas", F.lit(None).cast("date").alias("ultimo"), F.array().cast("array<string>").alias("padrao")
    )
    found, length = [], 0
    while True:
        later = F.filter("etapas", lambda e: F.col("ultimo").isNull() | (e["dia"] > F.col("ultimo")))
        grown = current.withColumn("etapas", later).select("atrasado", "etapas", "padrao", F.explode("etapas").alias("proxima"))
        length += 1
        grown.select("atrasado", "etapas", F.col("proxima.dia").alias("ultimo"), F.array_append("padrao", F.col("proxima.etapa")).alias("padrao")).write.parquet(f"{folder}/{length}")
        followers = spark.read.parquet(f"{folder}/{length}")
        common(followers).write.parquet(f"{folder}/common-{length}")
        patterns = spark.read.parquet(f"{folder}/common-{length}")
        if patterns.isEmpty():
            break
        if length > 1:
            found.append(patterns)
        current = followers.join(broadcast_if_bounded(patterns.select("padrao")), "padrao", "left_semi")
    every = patterns
    for patterns in found:
        every = every.union(patterns)
    return every.select(F.array_join("padrao", " > ").alias("padrao"), "projetos", (F.col("atrasados") * 100 / F.col("projetos")).alias("percentual_atrasado"))


# Newton steps at most, and the change of a coefficient at which they end.
NEWTON_STEPS = 50
PRECISION = 1e-9


def delay_drivers(enriched: DataFrame, as_of: dt.date) -> DataFrame:
    """How programme, state and size change the pace of completion: ``fator``, ``valor``, ``obras`` and ``razao``.

    ``enriched`` has project rows with their municipality. A proportional-hazards
    model of the days from start to completion, with works under way counted as
    unfinished on ``as_of``. Its factors are every programme and state that occur
    and the base-2 logarithm of the dwellings planned. ``razao`` is by how much a
    factor multiplies the pace, all others held equal; above 1 is faster. A
    penalty of half the squared coefficients keeps rare values near 1.

    Works are counted once by duration, factors and size. For each Newton step
    Spark sums their weights by day, programme and state; only these sums, whose
    number depends on the calendar and the categories, reach the driver.
    """
    spark = enriched.sparkSession
    durations = work_durations(enriched, as_of).where("unidades_previstas > 0")
    path = f"{new_run_dir(spark, 'delay_drivers')}/works"
    durations.groupBy("dias", "programa", "uf", "unidades_previstas").agg(
        F.count("*").alias("n"), F.count_if("done").alias("concluidas")
    ).write.parquet(path)
    works = spark.read.parquet(path).withColumn("z", F.log2("unidades_previstas"))

    def sums(slope: float) -> pd.DataFrame:
        weight = F.col("n") * F.exp(F.col("z") * slope)
        return works.groupBy("dias", "programa", "uf").agg(
            *(F.sum(weight * F.pow("z", F.lit(k))).alias(f"w{k}") for k in range(3)),
            F.sum("concluidas").alias("events"), F.sum(F.col("concluidas") * F.col("z")).alias("event_z"), F.sum("n").alias("n"),
        ).toPandas()

    cells = sums(0.0)
    if cells.empty:
        return spark.createDataFrame([], "fator string, valor string, obras long, razao double")
    ratios, labels = np.exp(hazard_coefficients(sums, cells)), []
    for name in ("programa", "uf"):
        places = _places(cells[name])
        labels += [(name, value, int(n)) for value, n in zip(places, np.bincount(_placed(cells[name], places), cells["n"]))]
    labels.append(("unidades_previstas", None, int(cells["n"].sum())))
    rows = [(*label, float(ratio)) for label, ratio in zip(labels, ratios)]
    return spark.createDataFrame(rows, "fator string, valor string, obras long, razao double")


def _places(labels: pd.Series) -> dict:
    """Each different label, null included, with its number in order of appearance."""
    return {label: k for k, label in enumerate(dict.fromkeys(None if pd.isna(x) else x for x in labels))}


def _placed(labels: pd.Series, places: dict) -> np.ndarray:
    return np.array([places[None if pd.isna(x) else x] for x in labels])


def hazard_coefficients(sums, cells: pd.DataFrame) -> np.ndarray:
    """Coefficients of all programmes, all states (in order of appearance in ``cells``) and the slope of the size.

    ``sums(slope)`` gives ``cells`` anew: per day, programme and state the weights
    ``exp(slope * z)`` of the works that lasted so long, and their products with ``z``
    and its square. Steps that would lower the penalised likelihood are halved.
    """
    programmes, states = _places(cells["programa"]), _places(cells["uf"])
    p, size = len(programmes), len(programmes) + len(states) + 1
    events = np.zeros(size)

    def evaluate(beta: np.ndarray):
        rows = sums(beta[-1])
        a, b = _placed(rows["programa"], programmes), _placed(rows["uf"], states) + p
        day = np.unique(rows["dias"], return_inverse=True)[1]
        z = np.full(len(a), size - 1)
        factor = np.exp(beta[a] + beta[b])
        w0, w1, w2 = (rows[f"w{k}"].to_numpy() * factor for k in range(3))
        done = rows["events"].to_numpy(float)
        finished = np.bincount(day, done)
        events[:] = np.bincount(a, done, size) + np.bincount(b, done, size)
        events[-1] = rows["event_z"].sum()
        # Sums over the works still open on each day: of weights, and of weights by factor.
        at_risk = np.zeros((len(finished), size))
        for column, weight in ((a, w0), (b, w0), (z, w1)):
            np.add.at(at_risk, (day, column), weight)
        at_risk = at_risk[::-1].cumsum(axis=0)[::-1]
        open_ = np.bincount(day, w0)[::-1].cumsum()[::-1]
        likelihood = events @ beta - finished @ np.log(open_) - beta @ beta / 2
        hazard = np.cumsum(finished / open_)[day]
        expected = finished / open_ @ at_risk
        second = np.zeros((size, size))
        for i, j, weight in ((a, a, w0), (b, b, w0), (a, b, w0), (b, a, w0), (a, z, w1), (z, a, w1), (b, z, w1), (z, b, w1), (z, z, w2)):
            np.add.at(second, (i, j), weight * hazard)
        second -= (at_risk * (finished / open_**2)[:, None]).T @ at_risk
        return likelihood, events - expected - beta, second + np.eye(size)

    beta = np.zeros(size)
    likelihood, gradient, curvature = evaluate(beta)
    for _ in range(NEWTON_STEPS):
        step = np.linalg.solve(curvature, gradient)
        while np.abs(step).max() > PRECISION:
            after = evaluate(beta + step)
            if after[0] >= likelihood - PRECISION * abs(likelihood):
                break
            step /= 2
        else:
            return beta + step
        beta, (likelihood, gradient, curvature) = beta + step, after
    return beta
