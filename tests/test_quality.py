"""Quality rules pass on good data and fail on their bad input."""

from __future__ import annotations

import pytest

from phi_lakehouse.operators import quality as Q
from phi_lakehouse.operators.deid import SILVER_COLUMNS

GOOD_ID = "3cc617f9-8c0c-13a2-53ec-954a79526c33"
SILVER_SCHEMA = (
    "id string, marital string, race string, ethnicity string, gender string, birthplace string, city string, "
    "state string, county string, fips bigint, zip string, healthcare_expenses double, healthcare_coverage double, "
    "income bigint, birth_year_bucket int"
)


def silver(spark, rows):
    base = dict(id=GOOD_ID, marital="M", race="white", ethnicity="nonhispanic", gender="F", birthplace="b", city="c",
                state="s", county="k", fips=1, zip="021", healthcare_expenses=1.0, healthcare_coverage=1.0, income=1,
                birth_year_bucket=1960)
    return spark.createDataFrame([tuple({**base, **r}[c] for c in SILVER_COLUMNS) for r in rows], SILVER_SCHEMA)


def results(df, checks):
    return {r[1]: r for r in Q.audit_results(df, checks).collect()}


def test_audit_passes_on_good_silver(spark):
    df = silver(spark, [{}] * 3)
    got = Q.audit_results(df, Q.applicable(df, Q.phi_audit_checks())).collect()
    assert len(got) == 17 and all(r["success"] for r in got)
    assert [r["seq"] for r in got] == list(range(1, 18))


@pytest.mark.parametrize(
    "bad, check",
    [
        ({"zip": "02134"}, "zip values <= 3 chars"),
        ({"birth_year_bucket": None}, "birth_year_bucket not null"),
        ({"birth_year_bucket": 1962}, "birth_year_bucket divisible by 5"),
        ({"id": None}, "id not null"),
        ({"id": GOOD_ID.upper()}, "id matches UUID format"),
        ({"id": GOOD_ID + "\n"}, "id matches UUID format"),
    ],
)
def test_each_value_check_fails_on_its_bad_input(spark, bad, check):
    df = silver(spark, [{}, bad])
    got = results(df, Q.applicable(df, Q.phi_audit_checks()))
    assert got[check]["success"] is False
    assert all(r["success"] for name, r in got.items() if name != check)


def test_absence_checks_compare_names_case_insensitively(spark):
    base = silver(spark, [{}])
    df = base.withColumn("Address", base["id"])
    assert results(df, Q.phi_audit_checks())["column 'first' absent"]["success"] is True
    assert Q.audit_results(df, Q.policy_audit_checks()).where("check = \"column 'address' absent\"").first()["success"] is False


def test_zip_check_is_left_out_without_zip(spark):
    df = silver(spark, [{}]).drop("zip")
    assert len(Q.applicable(df, Q.phi_audit_checks())) == 16


def test_empty_table_fails_row_count_and_gate(spark):
    df = silver(spark, [{}]).limit(0)
    rules = {r["rule"]: r for r in Q.rule_results(df, Q.gate_checks()).collect()}
    assert rules["RowCount > 0"]["success"] is False
    assert rules['Completeness "race" > 0.99']["success"] is False
    with pytest.raises(Q.ValidationFailed):
        Q.gate(Q.rule_results(df, Q.gate_checks()))


@pytest.mark.parametrize(
    "rows, rule",
    [
        ([{}] * 99 + [{"race": None}], 'Completeness "race" > 0.99'),
        ([{}, {"gender": "U"}], 'ColumnValues "gender" in ["M", "F"]'),
        ([{}, {"zip": "02134"}], 'ColumnValues "zip" matches "[0-9]{1,3}"'),
    ],
)
def test_gate_rules_fail_on_their_bad_input(spark, rows, rule):
    got = {r["rule"]: r for r in Q.rule_results(silver(spark, rows), Q.gate_checks()).collect()}
    assert got[rule]["success"] is False


def test_column_count_rule_catches_a_surviving_identifier(spark):
    base = silver(spark, [{}])
    df = base.withColumn("ssn", base["id"])
    got = {r["rule"]: r for r in Q.rule_results(df, Q.gate_checks()).collect()}
    assert got["ColumnCount = 15"]["success"] is False and got["ColumnCount = 15"]["observed_value"] == 16.0


def test_a_raw_id_left_in_place_passes_the_format_but_fails_the_raw_id_check(spark):
    raw = spark.createDataFrame([(GOOD_ID,)], "id string")
    df = silver(spark, [{}])
    assert results(df, Q.phi_audit_checks())["id matches UUID format"]["success"] is True
    assert Q.no_raw_ids(df, raw).first()["success"] is False


def test_report_row_counts_checks(spark):
    df = silver(spark, [{}, {"birth_year_bucket": None}])
    report = Q.audit_report(df, Q.applicable(df, Q.phi_audit_checks()), "20240101_000000", "somewhere").first()
    assert (report["checks_total"], report["checks_passed"], report["all_pass"]) == (17, 16, False)
    assert [r["check"] for r in report["results"]][:2] == ["column 'first' absent", "column 'middle' absent"]


def test_schema_drift_lists_mismatches(spark):
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    cat = StructType([StructField("id", StringType()), StructField("Part", StringType()), StructField("x", LongType())])
    fil = StructType([StructField("ID", StringType()), StructField("x", StringType())])
    assert Q.schema_drift(cat, fil) == [("part", "string", None), ("x", "bigint", "string")]


def test_a_missing_checked_column_fails_its_checks(spark):
    df = silver(spark, [{}]).drop("birth_year_bucket")
    got = results(df, Q.applicable(df, Q.phi_audit_checks()))
    assert got["birth_year_bucket not null"]["success"] is False
    assert got["birth_year_bucket divisible by 5"]["success"] is False
    assert got["id not null"]["success"] is True


def test_a_stricter_policy_is_audited_for_its_own_columns(spark):
    from phi_lakehouse.operators.deid import DeidPolicy

    checks = Q.policy_audit_checks(DeidPolicy(extra_drops=("city",)))
    df = spark.createDataFrame([("x", "y")], "id string, city string")
    failed = {r["check"] for r in Q.audit_results(df, Q.applicable(df, checks)).where("not success").collect()}
    assert "column 'city' absent" in failed and "column 'ssn' absent" not in failed
