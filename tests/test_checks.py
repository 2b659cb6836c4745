"""Check boundaries and the check summary."""

from __future__ import annotations

from decimal import Decimal

from billflow.operators import checks


def test_not_greater_than_one_boundary(spark):
    df = spark.createDataFrame([(1, 0.99), (2, 1.0), (3, 1.01), (4, None)], "id int, v double")
    assert [r["id"] for r in checks.not_greater_than_one(df, "v").collect()] == [3]


def test_not_less_than_zero_boundary(spark):
    df = spark.createDataFrame([(1, Decimal("-0.01")), (2, Decimal("0")), (3, None), (1, Decimal("-0.01"))],
                               "id bigint, amount decimal(18,2)")
    out = checks.not_less_than_zero(df, "amount", "id")
    assert out.columns == ["id", "amount"]
    assert out.count() == 2


def test_date_format_counts_non_iso_text(spark):
    values = ["2024-02-29", "2024-02-30", "2024-2-3", "03/02/2024", None]
    df = spark.createDataFrame([(v,) for v in values], "d string")
    assert [r["cnt"] for r in checks.date_format(df, "d").collect()] == [3]
    clean = spark.createDataFrame([("2024-01-01",), (None,)], "d string")
    assert checks.date_format(clean, "d").count() == 0


def test_sum_matches_skips_nulls(spark):
    df = spark.createDataFrame(
        [(1, Decimal("3"), Decimal("1"), Decimal("2")), (2, Decimal("4"), Decimal("1"), Decimal("2")),
         (3, None, Decimal("1"), Decimal("2")), (4, Decimal("1"), None, Decimal("1"))],
        "id int, total decimal(28,2), hard decimal(28,2), soft decimal(28,2)",
    )
    assert [r["id"] for r in checks.sum_matches(df, "total", ["hard", "soft"]).collect()] == [2]


def test_unique_on_two_columns_ignores_nulls(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (None, "a"), (None, "a"), (2, None), (2, None)],
                               "k bigint, s string")
    assert [tuple(r) for r in checks.unique(df, ["k", "s"]).collect()] == [(1, "a", 2)]


def test_run_checks_summarises_pass_warn_and_fail(spark):
    df = spark.createDataFrame([(1, -1.0), (2, 2.0)], "id int, v double")
    suite = [
        checks.Check("positive", "m", checks.WARN, lambda d: checks.not_less_than_zero(d, "v", "id")),
        checks.Check("at_most_one", "m", checks.ERROR, lambda d: checks.not_greater_than_one(d, "v")),
        checks.Check("ids_present", "m", checks.ERROR, lambda d: checks.not_null(d, "id")),
    ]
    got = {r["check_name"]: (r["failures"], r["status"]) for r in checks.run_checks({"m": df}, suite).collect()}
    assert got == {"positive": (1, "warn"), "at_most_one": (1, "fail"), "ids_present": (0, "pass")}


def test_project_record_checks_pass_and_fail(spark):
    columns = "project_id long, project_code string, project_type string"
    good = spark.createDataFrame([(1, "a", "x"), (2, "A", "")], columns)
    bad = spark.createDataFrame([(1, "a", None), (1, "a", "x"), (None, None, "x")], columns)
    for projects, failures in ((good, 0), (bad, 1)):
        found = checks.run_checks({"projects": projects}, checks.project_record_checks()).collect()
        assert [r["failures"] for r in found] == [failures] * 5
