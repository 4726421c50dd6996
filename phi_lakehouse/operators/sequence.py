"""Previous-row lookup within a key, safe for hot keys.

``lag(x).over(Window.partitionBy(key).orderBy(...))`` sends every row of a key to one task.
One patient may hold a large share of all encounters, so that task would carry it alone.
``previous_in_order`` gives the same answer with bounded tasks:

1. Range-partition rows on the full order ``(key, order…, row id)``.  Range bounds are
   sampled from the whole sort key, so a hot key — even a large group of identical rows — is
   spread over many contiguous segments.
2. One window over ``(segment, key)`` gives every row its in-segment predecessor, its rank in
   the segment and the segment's last value.
3. Only the first row of each (segment, key) lacks a predecessor there.  ``lag`` of the
   segment's last value over these first rows, per key and ordered by segment, supplies it.
   Even a hot key has only as many first rows as it has segments.

All steps are built-in operators in one plan, so the sampled segments are made once and every
row is seen in the segment that it is in.  The input is shuffled three times: by range, by
(segment, key), and with the first rows of each key put together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SEG = "_seq_segment"
_RN = "_seq_rank"
_LOCAL = "_seq_local_prev"
_LAST = "_seq_segment_last"
_CARRY = "_seq_carry"
_TIE = "_seq_tie"


def previous_in_order(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value: str,
    out: str,
    partitions: int | None = None,
    skew_safe: bool = True,
) -> DataFrame:
    """Adds ``out``: ``value`` of the row just before each row within its ``key``.

    Rows are ordered by ``order_by``, every column ascending with NULLs first.  The first row
    of a key gets NULL, and a NULL ``value`` on the previous row is returned as NULL, not
    skipped.  Rows whose ``key`` is NULL are not sequenced and get NULL.

    With ``skew_safe=False`` this is the plain single-window form, for inputs known to have
    no hot keys.
    """
    order_cols = [F.col(c).asc_nulls_first() for c in order_by]
    no_key = F.col(key).isNull()
    if not skew_safe:
        w = Window.partitionBy(key).orderBy(*order_cols)
        return df.withColumn(out, F.when(~no_key, F.lag(value).over(w)))

    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Rows equal in key and order are interchangeable, so a unique last sort key changes no
    # result; it lets the range partitioner split even a large group of identical rows.
    order_cols = order_cols + [F.col(_TIE).asc()]
    tied = df.withColumn(_TIE, F.monotonically_increasing_id())
    ranged = tied.repartitionByRange(n, F.col(key).asc_nulls_first(), *order_cols)
    segmented = ranged.withColumn(_SEG, F.spark_partition_id())

    w_local = Window.partitionBy(_SEG, key).orderBy(*order_cols)
    w_whole = w_local.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    local = segmented.select(
        "*",
        F.lag(value).over(w_local).alias(_LOCAL),
        F.row_number().over(w_local).alias(_RN),
        F.last(value).over(w_whole).alias(_LAST),
    )
    # First rows of all segments of a key stand together; every other row stays with its segment.
    firsts = Window.partitionBy(key, F.when(F.col(_RN) > 1, F.col(_SEG))).orderBy(_SEG)
    previous = F.when(F.col(_RN) > 1, F.col(_LOCAL)).otherwise(F.lag(_LAST).over(firsts))
    return local.withColumn(_CARRY, previous).select(*[F.col(c) for c in df.columns], F.when(~no_key, F.col(_CARRY)).alias(out))


def running_max(
    df: DataFrame, key: str, order_by: Sequence[str], value: str, out: str, inclusive: bool = False, partitions: int | None = None
) -> DataFrame:
    """Adds ``out``: the largest ``value`` of the rows before each row within its ``key``.

    With ``inclusive`` the row itself counts too.  Rows are ordered by ``order_by``, every
    column ascending with NULLs first; ties stand in any order.  The first row of a key has no
    rows before it and gets NULL.  Works in range-partitioned segments like
    ``previous_in_order``, so a hot key is spread over many tasks.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [*[F.col(c).asc_nulls_first() for c in order_by], F.col(_TIE).asc()]
    tied = df.withColumn(_TIE, F.monotonically_increasing_id())
    segmented = tied.repartitionByRange(n, F.col(key).asc_nulls_first(), *order).withColumn(_SEG, F.spark_partition_id())
    segment = Window.partitionBy(_SEG, key)
    in_order = segment.orderBy(*order)
    local = segmented.select(
        "*",
        F.max(value).over(in_order.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)).alias(_LOCAL),
        F.row_number().over(in_order).alias(_RN),
        F.max(value).over(segment).alias(_LAST),
    )
    # The first row of a segment gets the maximum of the key's earlier segments and shares it.
    firsts = Window.partitionBy(key, F.when(F.col(_RN) > 1, F.col(_SEG))).orderBy(_SEG)
    earlier = F.when(F.col(_RN) == 1, F.max(_LAST).over(firsts.rowsBetween(Window.unboundedPreceding, -1)))
    shared = local.withColumn(_CARRY, earlier).withColumn(_CARRY, F.max(_CARRY).over(segment))
    return shared.select(*[F.col(c) for c in df.columns], F.greatest(_CARRY, _LOCAL).alias(out))


def running_total(
    df: DataFrame, key: str, order_by: str, weight: str, out: str = "running_total", partitions: int | None = None
) -> DataFrame:
    """Adds ``out``: the sum of ``weight`` over the rows of the same ``key`` up to and including
    this row, in ascending ``order_by`` (NULLs first).

    Rows are range-partitioned on ``(key, order_by)``, summed locally per (segment, key), and
    offset by the totals of the key's earlier segments, taken from a table of at most one row
    per key and segment.  Rows should be distinct in ``(key, order_by)`` (for example a
    histogram of values with counts): range partitioning cannot split equal sort keys.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(key).asc_nulls_first(), F.col(order_by).asc_nulls_first()]
    segmented = df.repartitionByRange(n, *order).withColumn(_SEG, F.spark_partition_id())
    segment = Window.partitionBy(_SEG, key)
    in_order = segment.orderBy(F.col(order_by).asc_nulls_first())
    local = segmented.select(
        "*",
        F.sum(weight).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(_LOCAL),
        F.row_number().over(in_order).alias(_RN),
        F.sum(weight).over(segment).alias(_LAST),
    )
    # The first row of a segment gets the totals of the key's earlier segments and shares them.
    firsts = Window.partitionBy(key, F.when(F.col(_RN) > 1, F.col(_SEG))).orderBy(_SEG)
    earlier = F.when(F.col(_RN) == 1, F.sum(_LAST).over(firsts.rowsBetween(Window.unboundedPreceding, -1)))
    shared = local.withColumn(_CARRY, earlier).withColumn(_CARRY, F.coalesce(F.max(_CARRY).over(segment), F.lit(0)))
    return shared.select(*[F.col(c) for c in df.columns], (F.col(_CARRY) + F.col(_LOCAL)).alias(out))


def rank_within(df: DataFrame, key: str, value: str, out: str = "rank", partitions: int | None = None) -> DataFrame:
    """Adds ``out``: the 1-based position of each row within its ``key`` by ascending ``value``.

    Ties get distinct, arbitrary consecutive ranks.  For columns with repeated values prefer
    a histogram and ``running_total``, which range partitioning can always split.
    """
    ones = df.withColumn("_one", F.lit(1)).withColumn("_tie", F.monotonically_increasing_id())
    ordered = ones.withColumn("_order", F.struct(F.col(value), F.col("_tie")))
    ranked = running_total(ordered, key, "_order", "_one", out, partitions)
    return ranked.select(*[F.col(c) for c in df.columns], F.col(out).cast("bigint").alias(out))


def segment_sizes(df: DataFrame, key: str, order_by: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Rows per (segment, key) under the range partitioning ``previous_in_order`` uses.

    A diagnostic: it shows how many segments a hot key is spread over and how large the
    largest task of the sequencing window is.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c).asc_nulls_first() for c in order_by] + [F.col(_TIE).asc()]
    tied = df.withColumn(_TIE, F.monotonically_increasing_id())
    ranged = tied.repartitionByRange(n, F.col(key).asc_nulls_first(), *order_cols)
    return ranged.groupBy(F.spark_partition_id().alias("segment"), F.col(key)).agg(F.count(F.lit(1)).alias("rows"))
