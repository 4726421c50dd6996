"""Property tests: generated batches of values, each checked in one Spark job."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from phi_lakehouse.functions.parsing import strict_bigint, strict_double
from phi_lakehouse.functions.tokens import keyed_token
from phi_lakehouse.operators.erasure import erase_by_key, requested_subjects
from phi_lakehouse.operators.ingest import split_malformed

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
TEXT = st.text(alphabet="0123456789-+.eE aZ", max_size=12)


def python_bigint(s):
    if s is None or not re.fullmatch(r"-?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2**63) <= v < 2**63 else None


def python_double(s):
    if s is None or not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", s):
        return None
    return float(s)


@SETTINGS
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=60))
def test_strict_parsers_match_a_python_reference(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(strict_bigint("v").alias("b"), strict_double("v").alias("d")).collect()
    for v, r in zip(values, got):
        assert r["b"] == python_bigint(v)
        expected = python_double(v)
        assert (r["d"] is None and expected is None) or r["d"] == expected


@SETTINGS
@given(st.lists(st.text(max_size=20), min_size=1, max_size=80))
def test_tokens_are_injective_on_distinct_values(spark, key, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    pairs = {(r[0], r[1]) for r in df.select("v", keyed_token("v", key)).collect()}
    tokens = {}
    for v, t in pairs:
        tokens.setdefault(t, set()).add(v)
    assert all(len(vs) == 1 for vs in tokens.values())


@SETTINGS
@given(st.lists(st.lists(st.one_of(st.none(), st.just("x")), min_size=3, max_size=3), min_size=1, max_size=40))
def test_every_line_is_clean_or_malformed_exactly_once(spark, rows):
    df = spark.createDataFrame([(str(i), *r) for i, r in enumerate(rows)], "id string, col28 string, col29 string, col30 string")
    clean, bad = split_malformed(df, ["col28", "col29", "col30"])
    c = {r[0] for r in clean.select("id").collect()}
    b = {r[0] for r in bad.select("id").collect()}
    assert c.isdisjoint(b) and c | b == {str(i) for i in range(len(rows))}
    assert b == {str(i) for i, r in enumerate(rows) if any(v is not None for v in r)}


@SETTINGS
@given(
    st.lists(st.one_of(st.none(), st.sampled_from(["a", "A", "b", " c", "d"])), min_size=1, max_size=40),
    st.lists(st.one_of(st.none(), st.sampled_from(["A ", "b", "zz", "\tD"])), min_size=1, max_size=6),
)
def test_erasure_is_idempotent_and_keeps_null_keys(spark, keys, requested):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    req = spark.createDataFrame([(i, r) for i, r in enumerate(requested)], "request_id bigint, patient_id string")
    subjects = requested_subjects(req)
    once = erase_by_key(df, subjects, "k")
    twice = erase_by_key(once, subjects, "k")
    wanted = {r.strip().lower() for r in requested if r is not None}
    expected = sorted((k is None, k or "") for k in keys if k is None or k.lower() not in wanted)
    assert sorted((r[0] is None, r[0] or "") for r in once.collect()) == expected
    assert once.count() == twice.count()
    assert once.where(F.col("k").isNull()).count() == sum(k is None for k in keys)
