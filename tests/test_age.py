from casewatch.functions import age_in_years


def test_age_in_years(spark):
    rows = [(30, 1, 30.0), (6, 2, 0.5), (73, 3, 73 / 365), (40, 9, 40.0), (40, None, 40.0), (40, 0, 40.0),
            (None, 1, None), (None, 2, None), (999, 1, 999.0), (0, 3, 0.0)]
    df = spark.createDataFrame([(i, a, u) for i, (a, u, _) in enumerate(rows)], "i int, edad int, unidad int")
    out = df.select("i", age_in_years("edad", "unidad").alias("y"))
    assert dict(out.dtypes)["y"] == "double"
    got = {r.i: r.y for r in out.collect()}
    for i, (_, _, expected) in enumerate(rows):
        assert got[i] == expected
