"""Small operators on made-up rows."""

import pytest

from laketrail.operators.clean import rename_columns
from laketrail.operators.profile import profile_columns, repeated_keys
from laketrail.operators.quality import DROP, Rule, keep_passing, rule_report


def test_rename_ignores_case(spark):
    df = spark.createDataFrame([(1, 2)], "PULocationID int, DOLocationID int")
    out = rename_columns(df, {"PUlocationID": "PickupLocationId", "dolocationid": "DropLocationId"})
    assert out.columns == ["PickupLocationId", "DropLocationId"]
    with pytest.raises(ValueError):
        rename_columns(df, {"missing": "x"})


def test_profile_ignores_nulls(spark):
    df = spark.createDataFrame([(1, 2.0), (3, None), (None, 4.0)], "a int, b double")
    got = {r["summary"]: (r["a"], r["b"]) for r in profile_columns(df, ["a", "b"]).collect()}
    assert got["count"] == (2.0, 2.0)
    assert got["mean"] == (2.0, 3.0)
    assert got["min"] == (1.0, 2.0) and got["max"] == (3.0, 4.0)
    assert got["stddev"][0] == pytest.approx(2 ** 0.5)


def test_repeated_keys_compare_nulls_as_equal(spark):
    df = spark.createDataFrame(
        [(1, "a", None), (1, "a", None), (2, "a", 1.0), (2, "b", 1.0), (3, None, 2.0), (3, None, None), (4, "x", 1.0), (None, "y", 1.0), (None, "y", 1.0)],
        "k int, s string, d double",
    )
    got = {r["k"]: (r["copies"], r["identical"]) for r in repeated_keys(df, "k").collect()}
    assert got == {1: (2, True), 2: (2, False), 3: (2, False), None: (2, True)}


def test_rules_null_is_a_violation(spark):
    df = spark.createDataFrame([(1.0,), (None,), (-1.0,)], "d double")
    rules = [Rule("positive", "d > 0", DROP)]
    assert keep_passing(df, rules).count() == 1
    report = rule_report(df, rules).collect()[0]
    assert (report["violations"], report["passed"]) == (2, 1)
