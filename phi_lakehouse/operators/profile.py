"""Column profiles of raw extracts, computed on the whole table.

Wide profiles are organized around one long form: ``unpivot`` turns a table into
``(column_name, value)`` pairs, so distinct counts, top values and identifier shapes of every
column come from one scan and one shuffle instead of one pass per column.  Grouping
``(column_name, value)`` first lets map-side partial aggregation absorb hot values.

Exact order statistics never gather a column's values in one task: values are counted per
(column, value), running counts over that histogram come from ``running_total``
(range-partitioned segments), and only the values at the wanted ranks are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phi_lakehouse.functions.parsing import strict_double, whole_match
from phi_lakehouse.functions.patterns import IDENTIFIER_NAMES, IDENTIFIER_SHAPES
from phi_lakehouse.operators.sequence import running_total

NUMERIC_TEXT_COLUMNS = ("fips", "lat", "lon", "healthcare_expenses", "healthcare_coverage", "income")
CATEGORICAL_COLUMNS = ("marital", "race", "ethnicity", "gender", "state", "county")
QUARTILES = (0.25, 0.5, 0.75)
BINS = 10


def long_form(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, value)`` pairs of the given columns, values as text, NULLs kept."""
    cols = list(columns or df.columns)
    text = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
    return text.unpivot([], cols, "column_name", "value")


def table_profile(df: DataFrame, name: str) -> DataFrame:
    """Rows, columns, distinct rows (NULLs equal to NULLs) and repeated rows of one table."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    stats = per_row.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    return stats.select(
        F.lit(name).alias("table_name"),
        "row_count",
        F.lit(len(df.columns)).alias("column_count"),
        "distinct_rows",
        (F.col("row_count") - F.col("distinct_rows")).alias("duplicate_rows"),
    )


def _types(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    rows = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "ordinal int, column_name string, data_type string")


def column_profile(df: DataFrame, name: str, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Per column: stored type, missing count and share, distinct non-null count and share.

    Everything comes from the long form grouped by column: exact distinct counts first group
    by (column, value), which also yields the NULL counts; the approximate form keeps one
    HyperLogLog sketch per column instead.
    """
    long = long_form(df)
    if approximate:
        stats = long.groupBy("column_name").agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count_if(F.col("value").isNull()).alias("missing_count"),
            F.approx_count_distinct("value", rsd).alias("distinct_count"),
        )
    else:
        per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
        stats = per_value.groupBy("column_name").agg(
            F.sum("_n").alias("_rows"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).alias("missing_count"),
            F.count_if(F.col("value").isNotNull()).alias("distinct_count"),
        )
    joined = _types(df).join(stats, "column_name", "left")
    distinct_count = F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint")
    missing = F.coalesce(F.col("missing_count"), F.lit(0)).cast("bigint")
    rows = F.coalesce(F.col("_rows"), F.lit(0))
    non_null = rows - missing
    return joined.orderBy("ordinal").select(
        F.lit(name).alias("table_name"),
        "column_name",
        "data_type",
        missing.alias("missing_count"),
        F.try_divide(missing.cast("double"), rows.cast("double")).alias("missing_share"),
        distinct_count.alias("distinct_count"),
        F.when(non_null > 0, distinct_count.cast("double") / non_null.cast("double")).alias("distinct_share"),
    )


def numeric_long(df: DataFrame, columns: Sequence[str] = NUMERIC_TEXT_COLUMNS) -> DataFrame:
    """(column_name, text, v) with v the text read as a decimal number, NULL if invalid."""
    return long_form(df, columns).select("column_name", "value", strict_double("value").alias("v"))


def _moments(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("column_name").agg(
        F.count("v").alias("valid_count"),
        F.count_if(F.col("value").isNotNull() & F.col("v").isNull()).alias("invalid_count"),
        F.min("v").alias("min_value"),
        F.max("v").alias("max_value"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("stddev"),
    )


def _all_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    rows = [(i, c) for i, c in enumerate(columns)]
    return df.sparkSession.createDataFrame(rows, "ordinal int, column_name string")


def exact_quartiles(pairs: DataFrame, counts: DataFrame, quantiles: Sequence[float] = QUARTILES) -> DataFrame:
    """Per column, the value at position 1 + p(n - 1) of the ascending valid values,
    interpolating linearly between neighbours, for each p in ``quantiles``.

    Values are first counted per (column, value), so a value repeated on many lines is one
    row; a running count over that histogram (range-partitioned, see ``running_total``) gives
    each distinct value its range of ranks, and only the values whose range holds a wanted
    rank are kept.
    """
    hist = pairs.where(F.col("v").isNotNull()).groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("_w"))
    cum = running_total(hist, "column_name", "v", "_w", out="_upto")
    wanted_rows = []
    for i, p in enumerate(quantiles):
        pos = F.lit(1.0) + F.lit(p) * (F.col("valid_count") - 1).cast("double")
        wanted_rows.append(
            counts.where(F.col("valid_count") > 0).select(
                "column_name",
                F.lit(i).alias("_q"),
                pos.alias("_pos"),
                F.floor(pos).cast("bigint").alias("_lo"),
                F.ceil(pos).cast("bigint").alias("_hi"),
            )
        )
    wanted = wanted_rows[0]
    for w in wanted_rows[1:]:
        wanted = wanted.unionByName(w)
    ends = wanted.select("column_name", "_q", "_pos", "_lo", "_hi", F.explode(F.array("_lo", "_hi")).alias("_rank")).distinct()
    # At most two wanted ranks per column and quantile: a table with a proven small bound.
    covering = (F.col("_upto") - F.col("_w") < F.col("_rank")) & (F.col("_rank") <= F.col("_upto"))
    picked = cum.join(F.broadcast(ends), "column_name").where(covering)
    per_q = picked.groupBy("column_name", "_q", "_pos", "_lo", "_hi").agg(
        F.max(F.when(F.col("_rank") == F.col("_lo"), F.col("v"))).alias("_vlo"),
        F.max(F.when(F.col("_rank") == F.col("_hi"), F.col("v"))).alias("_vhi"),
    )
    value = F.col("_vlo") + (F.col("_pos") - F.col("_lo").cast("double")) * (F.col("_vhi") - F.col("_vlo"))
    return per_q.groupBy("column_name").pivot("_q", list(range(len(quantiles)))).agg(F.first(value))


def numeric_profile(
    df: DataFrame, columns: Sequence[str] = NUMERIC_TEXT_COLUMNS, approximate: bool = False, accuracy: int = 10000
) -> DataFrame:
    """Per numeric text column: valid and invalid counts, range, mean, sample deviation and
    quartiles (exact with interpolation, or sketch estimates that are values of the column)."""
    pairs = numeric_long(df, columns)
    moments = _moments(pairs)
    if approximate:
        q = pairs.groupBy("column_name").agg(F.percentile_approx("v", list(QUARTILES), accuracy).alias("_qs"))
        quart = q.select("column_name", *[F.col("_qs")[i].alias(str(i)) for i in range(len(QUARTILES))])
    else:
        quart = exact_quartiles(pairs, moments.select("column_name", "valid_count"))
    joined = _all_columns(df, columns).join(moments, "column_name", "left").join(quart, "column_name", "left")

    def nullable(c: str) -> Column:
        return F.when(F.col("valid_count") > 0, F.col(c))

    return joined.orderBy("ordinal").select(
        "column_name",
        F.coalesce(F.col("valid_count"), F.lit(0)).cast("bigint").alias("valid_count"),
        F.coalesce(F.col("invalid_count"), F.lit(0)).cast("bigint").alias("invalid_count"),
        nullable("min_value").alias("min_value"),
        nullable("max_value").alias("max_value"),
        nullable("mean").alias("mean"),
        F.when(F.col("valid_count") >= 2, F.col("stddev")).alias("stddev"),
        nullable("0").cast("double").alias("p25"),
        nullable("1").cast("double").alias("p50"),
        nullable("2").cast("double").alias("p75"),
    )


def histogram(df: DataFrame, columns: Sequence[str] = NUMERIC_TEXT_COLUMNS, bins: int = BINS) -> DataFrame:
    """Equal-width histograms of valid values; empty bins are listed with count 0.

    Bin b holds min + (b-1)w <= v < min + b*w, the last bin also holds max; with min = max
    every value is in bin 1.  The per-column ranges form a table of one row per column, which
    is joined to the values.
    """
    pairs = numeric_long(df, columns).where(F.col("v").isNotNull()).select("column_name", "v")
    ranges = pairs.groupBy("column_name").agg(F.min("v").alias("_min"), F.max("v").alias("_max"))
    ranges = ranges.select("column_name", "_min", ((F.col("_max") - F.col("_min")) / F.lit(float(bins))).alias("_w"))
    with_range = pairs.join(F.broadcast(ranges), "column_name")

    def lower(b: Column) -> Column:
        return F.col("_min") + (b - F.lit(1)).cast("double") * F.col("_w")

    guess = F.floor((F.col("v") - F.col("_min")) / F.col("_w")).cast("int") + F.lit(1)
    fixed = (
        F.when(F.col("v") < lower(guess), guess - 1)
        .when(F.col("v") >= lower(guess + 1), guess + 1)
        .otherwise(guess)
    )
    b = F.when(F.col("_w") == 0, F.lit(1)).otherwise(F.least(F.greatest(fixed, F.lit(1)), F.lit(bins)))
    counts = with_range.groupBy("column_name", b.alias("bin")).agg(F.count(F.lit(1)).alias("bin_count"))
    all_bins = ranges.select("column_name", "_min", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    joined = all_bins.join(counts, ["column_name", "bin"], "left")
    order = _all_columns(df, columns)
    return (
        joined.join(order, "column_name")
        .orderBy("ordinal", "bin")
        .select(
            "column_name",
            "bin",
            lower(F.col("bin")).alias("lower"),
            (F.col("_min") + F.col("bin").cast("double") * F.col("_w")).alias("upper"),
            F.coalesce(F.col("bin_count"), F.lit(0)).cast("bigint").alias("bin_count"),
        )
    )


def top_values(df: DataFrame, k: int = 5) -> DataFrame:
    """Per column, the ``k`` most frequent non-null values, ties to the smaller value.

    The row-number filter plans as a window group limit: each task keeps only its ``k`` best
    values per column before the shuffle, so no column's distinct values meet in one task.
    """
    rows = df.count()
    counts = (
        long_form(df)
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("value_count"))
    )
    w = Window.partitionBy("column_name").orderBy(F.col("value_count").desc(), F.col("value").asc())
    top = counts.withColumn("value_rank", F.row_number().over(w)).where(F.col("value_rank") <= k)
    order = _all_columns(df, df.columns)
    return (
        top.join(order, "column_name")
        .orderBy("ordinal", "value_rank")
        .select(
            "column_name",
            F.col("value_rank").cast("int").alias("value_rank"),
            "value",
            "value_count",
            (F.col("value_count").cast("double") / F.lit(float(rows))).alias("share"),
        )
    )


def _pairs(columns: Sequence[str]) -> list[tuple[str, str]]:
    ordered = sorted(columns)
    return [(a, b) for i, a in enumerate(ordered) for b in ordered[i + 1 :]]


def pearson_pairs(df: DataFrame, columns: Sequence[str] = NUMERIC_TEXT_COLUMNS) -> DataFrame:
    """Pearson correlation for every unordered pair, over lines where both values are valid.

    Each line is expanded to one (pair, a, b) row per pair with both values valid, and the
    pairs are aggregated side by side; NULL below two lines or for a constant column.
    """
    pairs = _pairs(columns)
    typed = df.select(*[strict_double(c).alias(c) for c in columns])
    expanded = typed.select(
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("pair"), F.col(a).alias("a"), F.col(b).alias("b")) for i, (a, b) in enumerate(pairs)])
        ).alias("p")
    ).select("p.*").where(F.col("a").isNotNull() & F.col("b").isNotNull())
    stats = expanded.groupBy("pair").agg(
        F.count(F.lit(1)).alias("n"),
        F.corr("a", "b").alias("r"),
        F.var_pop("a").alias("va"),
        F.var_pop("b").alias("vb"),
    )
    names = df.sparkSession.createDataFrame(
        [(i, a, b) for i, (a, b) in enumerate(pairs)], "pair int, column_a string, column_b string"
    )
    ok = (F.col("n") >= 2) & (F.col("va") > 0) & (F.col("vb") > 0)
    return (
        names.join(stats, "pair", "left")
        .orderBy("pair")
        .select("column_a", "column_b", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("pair_count"), F.when(ok, F.col("r")).alias("pearson"))
    )


def cramers_v_pairs(df: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Cramér's V of every unordered pair of categorical columns, without bias correction.

    Lines are expanded to one (pair, x, y) row per pair and counted per cell; everything after
    that works on the contingency cells, which are bounded by the distinct value pairs.
    """
    pairs = _pairs(columns)
    cells_long = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("pair"), F.col(a).cast("string").alias("x"), F.col(b).cast("string").alias("y"))
                    for i, (a, b) in enumerate(pairs)
                ]
            )
        ).alias("c")
    ).select("c.*")
    cells = (
        cells_long.where(F.col("x").isNotNull() & F.col("y").isNotNull())
        .groupBy("pair", "x", "y")
        .agg(F.count(F.lit(1)).cast("double").alias("o"))
    )
    by_pair = Window.partitionBy("pair")
    row_tot = F.sum("o").over(Window.partitionBy("pair", "x"))
    col_tot = F.sum("o").over(Window.partitionBy("pair", "y"))
    with_totals = cells.select("pair", "x", "y", "o", row_tot.alias("r_i"), col_tot.alias("c_j"), F.sum("o").over(by_pair).alias("n"))
    stats = with_totals.groupBy("pair").agg(
        F.first("n").alias("n"),
        F.sum(F.col("o") * F.col("o") / (F.col("r_i") * F.col("c_j"))).alias("s"),
        F.count_distinct("x").alias("r"),
        F.count_distinct("y").alias("c"),
    )
    chi2 = F.col("n") * (F.col("s") - F.lit(1.0))
    k = F.least(F.col("r"), F.col("c")) - F.lit(1)
    v = F.when((F.col("r") > 1) & (F.col("c") > 1) & (F.col("n") > 0), F.sqrt(F.greatest(chi2, F.lit(0.0)) / (F.col("n") * k)))
    names = df.sparkSession.createDataFrame(
        [(i, a, b) for i, (a, b) in enumerate(pairs)], "pair int, column_a string, column_b string"
    )
    return (
        names.join(stats, "pair", "left")
        .orderBy("pair")
        .select("column_a", "column_b", F.coalesce(F.col("n"), F.lit(0.0)).cast("bigint").alias("pair_count"), v.alias("cramers_v"))
    )


def identifier_candidates(
    df: DataFrame,
    shapes: Sequence[str] = IDENTIFIER_SHAPES,
    names: Sequence[str] = IDENTIFIER_NAMES,
    distinct_threshold: float = 0.9,
    shape_threshold: float = 0.5,
) -> DataFrame:
    """Per column: non-null values, distinct share, share of identifier-shaped values, flag.

    A column is flagged when its name is a known identifier, when most values look like an
    identifier, or when almost every value is distinct and the values are mostly not numbers
    (near-unique measurements such as money amounts are not identifiers by themselves).
    """
    value = F.col("value")
    shape = F.lit(False)
    for s in shapes:
        shape = shape | whole_match(value, s)
    per_value = (
        long_form(df)
        .where(value.isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(
            "column_name",
            "_n",
            F.coalesce(shape, F.lit(False)).alias("_shape"),
            strict_double(value).isNotNull().alias("_number"),
        )
    )
    stats = per_value.groupBy("column_name").agg(
        F.sum("_n").alias("non_null"),
        F.count(F.lit(1)).alias("_distinct"),
        F.sum(F.when(F.col("_shape"), F.col("_n")).otherwise(0)).alias("_shaped"),
        F.sum(F.when(F.col("_number"), F.col("_n")).otherwise(0)).alias("_numbers"),
    )
    order = _all_columns(df, df.columns)
    joined = order.join(stats, "column_name", "left")
    non_null = F.coalesce(F.col("non_null"), F.lit(0)).cast("bigint")
    distinct_share = F.when(non_null > 0, F.col("_distinct").cast("double") / non_null.cast("double"))
    pattern_share = F.when(non_null > 0, F.col("_shaped").cast("double") / non_null.cast("double"))
    number_share = F.when(non_null > 0, F.col("_numbers").cast("double") / non_null.cast("double"))
    flagged = (
        F.lower(F.col("column_name")).isin(*[n.lower() for n in names])
        | F.coalesce(pattern_share >= F.lit(shape_threshold), F.lit(False))
        | F.coalesce((distinct_share >= F.lit(distinct_threshold)) & (number_share < F.lit(0.5)), F.lit(False))
    )
    return joined.orderBy("ordinal").select(
        "column_name", non_null.alias("non_null"), distinct_share.alias("distinct_share"),
        pattern_share.alias("pattern_share"), flagged.alias("flagged"),
    )
