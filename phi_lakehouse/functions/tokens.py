"""Identifier tokens.

``keyed_token`` is an HMAC-SHA256 pseudonym built only from built-in expressions (``sha2``,
``concat`` and ``unhex``), so it stays inside whole-stage code generation.  Equal inputs give
equal tokens, which keeps de-identified tables joinable; the first 128 bits are written in
the familiar lower-case 8-4-4-4-12 shape.  Whoever holds the key can re-link tokens, so the
key is kept apart from the data and the inner and outer pads appear in query plans: treat
plans and event logs of tokenizing jobs as sensitive.

``random_token`` gives fresh UUIDs for exports that must link to nothing.
"""

from __future__ import annotations

import hashlib
import secrets
import time

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BLOCK_SIZE = 64  # SHA-256 block size in bytes
KEY_BYTES = 32


def _pads(key: bytes) -> tuple[str, str]:
    if len(key) > BLOCK_SIZE:
        key = hashlib.sha256(key).digest()
    key = key.ljust(BLOCK_SIZE, b"\x00")
    inner = bytes(b ^ 0x36 for b in key)
    outer = bytes(b ^ 0x5C for b in key)
    return inner.hex(), outer.hex()


def hmac_sha256_hex(c: Column, key: bytes) -> Column:
    """HMAC-SHA256 of a string column's UTF-8 bytes, as 64 lower-case hex digits."""
    inner, outer = _pads(key)
    inner_digest = F.unhex(F.sha2(F.concat(F.unhex(F.lit(inner)), F.encode(c, "UTF-8")), 256))
    return F.sha2(F.concat(F.unhex(F.lit(outer)), inner_digest), 256)


def uuid_shape(hex32: Column) -> Column:
    """Formats 32 hex digits as 8-4-4-4-12."""
    return F.concat_ws(
        "-",
        F.substring(hex32, 1, 8),
        F.substring(hex32, 9, 4),
        F.substring(hex32, 13, 4),
        F.substring(hex32, 17, 4),
        F.substring(hex32, 21, 12),
    )


def keyed_token(c: str | Column, key: bytes) -> Column:
    """Stable UUID-shaped pseudonym of a value; NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNotNull(), uuid_shape(hmac_sha256_hex(col, key)))


def random_token() -> Column:
    """A fresh random UUID per row, lower-case 8-4-4-4-12 hex."""
    return F.lower(F.expr("uuid()"))


def new_key() -> bytes:
    """A fresh random tokenization key."""
    return secrets.token_bytes(KEY_BYTES)


def _stored_key(spark: SparkSession, key_path: str) -> bytes | None:
    """The key kept at ``key_path`` (the smallest, should there be several), if there is one."""
    try:
        text = spark.read.text(key_path).agg(F.min(F.trim("value"))).first()[0]
    except Exception as err:  # a missing key file is the first-use case
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return None
    return bytes.fromhex(text) if text else None


def load_or_create_key(spark: SparkSession, key_path: str, patience: float = 30.0) -> bytes:
    """Reads the tokenization key kept at ``key_path``; creates it on first use.

    The key is one line of hex text stored through Spark's file system layer, so it lives on
    the same shared storage as the lakehouse and every job of that lakehouse tokenizes alike.
    A folder without a key belongs to a job that is creating one, or that died while doing so:
    after ``patience`` seconds the key is added to it.
    """
    key = _stored_key(spark, key_path)
    if key is not None:
        return key
    fresh = spark.createDataFrame([(new_key().hex(),)], "value string").coalesce(1)
    try:
        fresh.write.mode("errorifexists").text(key_path)
    except Exception as err:
        if "PATH_ALREADY_EXISTS" not in str(err) and "already exists" not in str(err):
            raise
        until = time.monotonic() + patience
        while _stored_key(spark, key_path) is None:
            if time.monotonic() >= until:
                fresh.write.mode("append").text(key_path)
                break
            time.sleep(1)
    return _stored_key(spark, key_path)
