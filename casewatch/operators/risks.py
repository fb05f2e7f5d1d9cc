"""What raises the odds of dying, each factor on its own with the others held equal."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.operators.reports import age_band

FACTORS = ("age_band", "sexo", "tipo_contagio", "cod_etnia")


def death_risk_factors(clean: DataFrame) -> DataFrame:
    """How each level of each factor changes the odds of dying: factor, level, cases, deaths, odds.

    Only cases that ended count, by death or recovery; null is a level like any other.  The
    odds come from a logistic model with one weight per level and a penalty of half the sum of
    their squares, so those of one factor multiply to 1 and rare levels stay near it.  Without
    any death, or any recovery, there are no rows.

    Spark counts the cases and deaths of each combination of levels.  The model is fitted at
    once, to these counts alone: their number depends on the levels, not on the cases.
    """
    ended = clean.filter(F.col("recuperado").isin("Fallecido", "Recuperado")).withColumn("age_band", age_band("edad_anios"))
    levels = [F.col(name).cast("string").alias(name) for name in FACTORS]
    died = F.count_if(F.col("recuperado") == "Fallecido").alias("deaths")
    counts = ended.groupBy(*levels).agg(F.count("*").alias("cases"), died).collect()

    cases, deaths = (np.array([row[name] for row in counts], np.int64) for name in ("cases", "deaths"))
    names = sorted({(factor, row[factor]) for row in counts for factor in FACTORS}, key=lambda x: (x[0], x[1] or ""))
    place = {name: n for n, name in enumerate(names)}
    cells = np.array([[place[factor, row[factor]] for factor in FACTORS] for row in counts]).reshape(-1, len(FACTORS))
    rows = []
    if 0 < deaths.sum() < cases.sum():
        odds = np.exp(level_weights(cells, cases, deaths, len(names)))
        per_level = lambda n: np.bincount(cells.ravel(), np.repeat(n, len(FACTORS)), len(names))
        rows = [(*name, int(n), int(d), float(o)) for name, n, d, o in zip(names, per_level(cases), per_level(deaths), odds)]
    return clean.sparkSession.createDataFrame(rows, "factor string, level string, cases long, deaths long, odds double")


def level_weights(cells: np.ndarray, cases: np.ndarray, deaths: np.ndarray, n_levels: int) -> np.ndarray:
    """The penalised logistic weights of all levels, by Newton's method.

    Each row of ``cells`` holds the level numbers of one combination.
    """
    columns = np.column_stack([cells, np.full(len(cells), n_levels)])  # the last weight is the constant
    penalty = np.append(np.ones(n_levels), 0.0)

    def fit(weights: np.ndarray) -> float:
        log_odds = weights[columns].sum(axis=1)
        return deaths @ log_odds - cases @ np.logaddexp(0, log_odds) - penalty @ weights**2 / 2

    weights = np.append(np.zeros(n_levels), np.log(deaths.sum() / (cases.sum() - deaths.sum())))
    for _ in range(200):
        share = (1 + np.tanh(weights[columns].sum(axis=1) / 2)) / 2
        slope = np.bincount(columns.ravel(), np.repeat(deaths - cases * share, columns.shape[1]), len(weights)) - penalty * weights
        bend = np.diag(penalty)
        for one in columns.T:
            for other in columns.T:
                np.add.at(bend, (one, other), cases * share * (1 - share))
        step = np.linalg.solve(bend, slope)
        if np.abs(step).max() < 1e-9:
            return (weights + step)[:n_levels]
        while fit(weights + step) < fit(weights) - 1e-9 * abs(fit(weights)):
            step = step / 2
        weights = weights + step
    raise ArithmeticError("the model of death risks did not settle")
