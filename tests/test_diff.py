from salesyard.operators.diff import diff_keyed, diff_tables


def test_multiset_differences(spark):
    schema = "a string, b int"
    actual = spark.createDataFrame([("x", 1), ("x", 1), (None, 2), ("y", None)], schema)
    expected = spark.createDataFrame([("x", 1), (None, 2), (None, 2), ("z", 3)], schema)
    got = sorted(map(tuple, diff_tables(actual, expected).collect()), key=repr)
    assert got == sorted(
        [("missing", None, 2, 1), ("missing", "z", 3, 1), ("unexpected", "x", 1, 1), ("unexpected", "y", None, 1)], key=repr
    )
    assert diff_tables(actual, actual).count() == 0


def test_keyed_diff_with_tolerance(spark):
    schema = "k string, v double, t string"
    actual = spark.createDataFrame([("a", 1.0, "x"), ("b", 2.0, "y"), ("c", 3.0, "z")], schema)
    expected = spark.createDataFrame([("a", 1.005, "x"), ("b", 2.5, "y"), ("d", 4.0, "w")], schema)
    got = {r["k"]: (r["side"], r["columns"]) for r in diff_keyed(actual, expected, ["k"]).collect()}
    assert got == {"b": ("changed", ["v"]), "c": ("unexpected", []), "d": ("missing", [])}


def test_keyed_diff_gives_both_values_and_counts_a_lost_number_as_changed(spark):
    schema = "k string, v double, t string"
    actual = spark.createDataFrame([("a", None, "x"), ("b", 2.0, "y"), (None, 1.0, None)], schema)
    expected = spark.createDataFrame([("a", 1.0, "x"), ("b", 2.0, "y"), ("c", 4.0, "w")], schema)
    got = {r["k"]: (r["side"], [tuple(v) for v in r["values"]]) for r in diff_keyed(actual, expected, ["k"], keep_same=True).collect()}
    assert got == {
        "a": ("changed", [("v", "1.0", None)]),
        "b": ("same", []),
        "c": ("missing", [("v", "4.0", None), ("t", "w", None)]),
        None: ("unexpected", [("v", None, "1.0"), ("t", None, None)]),
    }
