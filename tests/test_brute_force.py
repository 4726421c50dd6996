"""Jobs without a SQL statement, checked row by row against plain Python."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import re

import pandas as pd

from phi_lakehouse.plans import audit, consent, deidentify

from helpers import TEST_KEY_HEX, data_dir

KEY = bytes.fromhex(TEST_KEY_HEX)


def token(raw):
    if raw is None:
        return None
    h = hmac.new(KEY, raw.encode("utf-8"), hashlib.sha256).hexdigest()[:32]
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:32]}"


def as_bigint(s):
    if s is None or not re.fullmatch(r"-?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2**63) <= v < 2**63 else None


def as_double(s):
    if s is None or not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", s):
        return None
    return float(s)


def bucket(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        y = dt.date.fromisoformat(s).year
    except ValueError:
        return None
    return y - y % 5


def expected_silver(raw: pd.DataFrame) -> list[tuple]:
    overflow = [f"col{i}" for i in range(28, 36)]
    rows = []
    for r in raw.to_dict("records"):
        r = {k: (None if pd.isna(v) else v) for k, v in r.items()}
        if any(r[c] is not None for c in overflow):
            continue
        rows.append((
            token(r["id"]), r["marital"], r["race"], r["ethnicity"], r["gender"], r["birthplace"], r["city"],
            r["state"], r["county"], as_bigint(r["fips"]), None if r["zip"] is None else r["zip"][:3],
            as_double(r["healthcare_expenses"]), as_double(r["healthcare_coverage"]), as_bigint(r["income"]),
            bucket(r["birthdate"]),
        ))
    return rows


def test_deidentify_patients_row_by_row(spark):
    for folder in ("sf0.01", "odd"):
        source = data_dir(folder)
        raw = pd.read_parquet(source + "/patient_extract.parquet")
        got = sorted((tuple(r) for r in deidentify.deidentify_patients(spark, source).collect()), key=str)
        assert got == sorted(expected_silver(raw), key=str)


def test_encounter_tokens_row_by_row(spark):
    source = data_dir("odd")
    raw = pd.read_parquet(source + "/encounter_extract.parquet")
    def plain(v):
        return None if pd.isna(v) else v

    expected = sorted(
        (tuple(map(plain, r[:3])) + (token(plain(r[3])),) + tuple(map(plain, r[4:])) for r in raw.itertuples(index=False)),
        key=str,
    )
    got = sorted((tuple(r) for r in deidentify.deidentified_encounters(spark, source).collect()), key=str)
    assert got == expected


def test_consent_from_requests_row_by_row(spark):
    source = data_dir("odd")
    raw = pd.read_parquet(source + "/patient_extract.parquet")
    requests = pd.read_parquet(source + "/erasure_requests.parquet")
    firsts = {}
    for r in requests.itertuples(index=False):
        if r.patient_id is None or pd.isna(r.patient_id):
            continue
        subject = r.patient_id.strip().lower()
        day = pd.Timestamp(r.requested_at).tz_convert("UTC").date()
        firsts[subject] = min(firsts.get(subject, day), day)
    overflow = [f"col{i}" for i in range(28, 36)]
    clean = raw[raw[overflow].isna().all(axis=1)]
    expected = sorted(
        (token(i), i.lower() in firsts, firsts.get(i.lower())) for i in clean["id"]
    )
    got = sorted((r["id"], r["erasure_requested"], r["erasure_date"]) for r in consent.consent_from_requests(spark, source).collect())
    assert got == expected


def test_distinct_principal_estimates_are_within_five_percent(spark):
    source = data_dir("sf0.01")
    exact = {}
    for r in audit.storage_access_events(spark, source).collect():
        t = r["time"]
        if t is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z", t):
            continue
        try:
            day = dt.datetime.strptime(t, "%Y-%m-%dT%H:%M:%SZ").date()
        except ValueError:
            continue
        e = exact.setdefault(day, [0, set(), set()])
        e[0] += 1
        if r["principal"]:
            e[1].add(r["principal"])
        if r["bucket"]:
            e[2].add(r["bucket"])
    got = {r["event_date"]: r for r in audit.distinct_principals_approx(spark, source).collect()}
    assert set(got) == set(exact)
    for day, (events, principals, buckets) in exact.items():
        assert got[day]["events"] == events
        assert abs(got[day]["principals"] - len(principals)) <= 0.05 * len(principals)
        assert abs(got[day]["buckets"] - len(buckets)) <= 0.05 * len(buckets)
