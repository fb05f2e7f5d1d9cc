"""Usual forms of place names against a comparison of all pairs."""

from __future__ import annotations

import random
import unicodedata
from collections import Counter, defaultdict

import pytest

from casewatch.operators.places import match_place_names, usual_forms
from casewatch.plans import queries


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def matched_plainly(counts):
    """The usual form of each name of a Counter."""
    form = {name: unicodedata.normalize("NFC", name).upper() for name in counts}
    near = lambda a, b: abs(len(a) - len(b)) <= 2 and edits(a, b) <= (1 if len(a) < 8 else 2)
    by_form = {}
    for name, n in counts.items():
        by_form[form[name]] = min(by_form.get(form[name], (0, "")), (-n, name.encode()))
    usual = {a: min(best for b, best in by_form.items() if near(a, b))[1].decode() for a in by_form}
    return {name: usual[form[name]] for name in counts}


def test_equals_a_comparison_of_all_pairs(spark):
    rng = random.Random(9)
    names = ["", "A", "É", "É", "ab", "abc", "San José", "SAN JOSE", "Bahía Honda", "x" * 150]
    for name in list(names) * 12:
        letters = list(name)
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(letters) + 1)
            letters[at : at + rng.randrange(2)] = rng.choice(["", "a", "É", " ", "zz"])
        names.append("".join(letters))
    counts = {scope: Counter(rng.choices(names, k=400)) for scope in ("s", "t")}
    rows = [(scope, name, n) for scope, own in counts.items() for name, n in own.items()]
    found = usual_forms(spark.createDataFrame(rows, "scope string, name string, cases long")).collect()
    expected = {(scope, name, usual) for scope, own in counts.items() for name, usual in matched_plainly(own).items()}
    assert len(found) == len(rows) and {tuple(r) for r in found} == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_names_of_the_extract(spark, tables_root, folder):
    clean = queries.clean_case_table(spark, f"{tables_root}/{folder}")
    cases = Counter({(r.departamento, r.municipio): r.n for r in clean.groupBy("departamento", "municipio").agg({"*": "count"}).toDF("departamento", "municipio", "n").collect()})
    departments, towns = Counter(), defaultdict(Counter)
    for (department, _), n in cases.items():
        departments[department] += n
    usual = matched_plainly(departments)
    for (department, town), n in cases.items():
        towns[usual[department]][town] += n
    usual_towns = {department: matched_plainly(own) for department, own in towns.items()}
    expected = {(d, t, n, usual[d], usual_towns[usual[d]][t]) for (d, t), n in cases.items()}
    found = match_place_names(clean)
    assert found.columns == ["departamento", "municipio", "cases", "departamento_usual", "municipio_usual"]
    assert {tuple(r) for r in found.collect()} == expected and found.count() == len(expected)
