"""Death risk factors: the weights must balance each level's deaths, which only the optimum does."""

import math
import random
from collections import Counter, defaultdict

import pytest
from test_surveillance import clean_table

from casewatch.operators.risks import FACTORS, death_risk_factors


def ended(age, sex, source, group, outcome):
    return {"edad_anios": age, "sexo": sex, "tipo_contagio": source, "cod_etnia": group, "recuperado": outcome}


def levels(row):
    low = int(row["edad_anios"] // 10 * 10)
    group = row["cod_etnia"]
    return list(zip(FACTORS, (f"{low}-{low + 9}", row["sexo"], row["tipo_contagio"], None if group is None else str(group))))


def test_weights_are_the_optimum(spark):
    rng = random.Random(2)
    rows = []
    for _ in range(3_000):
        age, sex = rng.choice([15.0, 45.5, 75.0]), rng.choice("FM")
        died = rng.random() < 0.02 + 0.3 * (age > 60) + 0.05 * (sex == "M")
        rows.append(ended(age, sex, rng.choice(["Importado", "Relacionado"]), rng.choice([None, 1, 6, 6, 6]), "Fallecido" if died else "Recuperado"))
    rows.append(ended(15.0, "F", "Desconocido", 1, "Fallecido"))  # a level of which everyone died
    found = {(r.factor, r.level): r for r in death_risk_factors(clean_table(spark, [*rows, ended(5.0, "F", "Importado", 2, "Activo")])).collect()}
    cases = Counter(level for row in rows for level in levels(row))
    deaths = Counter(level for row in rows if row["recuperado"] == "Fallecido" for level in levels(row))
    assert {level: (r.cases, r.deaths) for level, r in found.items()} == {level: (n, deaths[level]) for level, n in cases.items()}

    weight = {level: math.log(r.odds) for level, r in found.items()}
    log_odds = [sum(weight[level] for level in levels(row)) for row in rows]
    low, high = -20.0, 20.0
    for _ in range(100):  # the constant that makes expected deaths equal those counted
        constant = (low + high) / 2
        expected = sum(1 / (1 + math.exp(-constant - x)) for x in log_odds)
        low, high = (constant, high) if expected < sum(r["recuperado"] == "Fallecido" for r in rows) else (low, constant)
    surplus = defaultdict(float)
    for row, x in zip(rows, log_odds):
        for level in levels(row):
            surplus[level] += (row["recuperado"] == "Fallecido") - 1 / (1 + math.exp(-constant - x))
    for level in weight:
        assert surplus[level] == pytest.approx(weight[level], abs=1e-6)
    assert weight["age_band", "70-79"] > weight["sexo", "M"] > 0


@pytest.mark.parametrize("outcomes", [[], ["Recuperado"], ["Fallecido", "Fallecido"], ["Activo"]])
def test_nothing_to_compare(spark, outcomes):
    assert death_risk_factors(clean_table(spark, [ended(30.0, "F", "Importado", 1, outcome) for outcome in outcomes])).count() == 0
