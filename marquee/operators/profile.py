"""Profiling: shape, per-column summaries, missing cells, distinct counts and data-quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from marquee import functions as mf
from marquee.operators.quantiles import quantiles_from_counts, quantiles_whole
from marquee.session import attach
from marquee.sources.ratings import invalid_reason

SUMMARY_SCHEMA = (
    "column_name string, n_present bigint, n_missing bigint, min double, q1 double, "
    "median double, mean double, q3 double, max double"
)
FULL_SUMMARY_SCHEMA = (
    "column_name string, kind string, n_present bigint, n_missing bigint, n_distinct bigint, min double, "
    "q1 double, median double, mean double, q3 double, max double"
)
QUARTILES = [0.25, 0.5, 0.75]


def table_shape(df: DataFrame) -> DataFrame:
    """Row count and column count in one row."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"), F.lit(len(df.columns)).cast("int").alias("n_columns")
    )


def _is_double(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, (DoubleType, FloatType))


def missing_cells(df: DataFrame) -> DataFrame:
    """Missing cells per column (null, and NaN for floating columns) and their total."""
    counts = [
        F.count_if(mf.missing(F.col(c), _is_double(df, c))).alias(c) for c in df.columns
    ]
    out = df.agg(*counts)
    return out.withColumn("total", sum((F.col(c) for c in df.columns), F.lit(0)).cast("bigint"))


def column_summary(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: present and missing counts, min, quartiles, mean and max.

    NaN counts as missing.  Quartiles interpolate linearly between order
    statistics.  Whole-number columns use exact radix selection, which scales
    to any number of distinct values; floating columns use a frequency table
    of their distinct values (a rating scale has a handful).
    """
    spark: SparkSession = df.sparkSession
    moments = df.agg(*[
        e
        for c in columns
        for e in (
            F.count_if(~mf.missing(F.col(c), _is_double(df, c))).alias(f"{c}__n"),
            F.count_if(mf.missing(F.col(c), _is_double(df, c))).alias(f"{c}__miss"),
            F.min(F.when(~mf.missing(F.col(c), _is_double(df, c)), F.col(c))).cast("double").alias(f"{c}__min"),
            F.max(F.when(~mf.missing(F.col(c), _is_double(df, c)), F.col(c))).cast("double").alias(f"{c}__max"),
            F.avg(F.when(~mf.missing(F.col(c), _is_double(df, c)), F.col(c))).alias(f"{c}__mean"),
        )
    ]).first()
    rows = []
    for c in columns:
        n = moments[f"{c}__n"]
        if n == 0:
            qs = [None, None, None]
        elif _is_double(df, c):
            counts = (
                df.where(~mf.missing(F.col(c), True))
                .groupBy(c).agg(F.count(F.lit(1)).alias("_w"))
            )
            qrow = quantiles_from_counts(counts, c, "_w", QUARTILES).first()
            qs = [qrow[f"q{i}"] for i in range(3)]
        else:
            _, qs = quantiles_whole(df, c, QUARTILES)
        rows.append((
            c, n, moments[f"{c}__miss"], moments[f"{c}__min"],
            None if qs[0] is None else float(qs[0]),
            None if qs[1] is None else float(qs[1]),
            moments[f"{c}__mean"],
            None if qs[2] is None else float(qs[2]),
            moments[f"{c}__max"],
        ))
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def full_summary(df: DataFrame, numbers: list[str], texts: list[str]) -> DataFrame:
    """One row per column, text columns included, with its kind and exact number of different values.

    Number columns have the figures of :func:`column_summary`; for text they
    are null, and empty texts count as present.  All columns' distinct values
    are counted in one pass, repeats being dropped before the shuffle.
    """
    columns = [*numbers, *texts]
    present = {c: F.when(~mf.missing(F.col(c), _is_double(df, c)), F.col(c)) for c in columns}
    found = df.agg(*[F.count_distinct(present[c]).alias(f"{c}__distinct") for c in columns]).join(
        df.agg(*[F.count(present[c]).alias(f"{c}__n") for c in texts], F.count("*").alias("_rows"))).first()
    figures = {r["column_name"]: r for r in column_summary(df.select(*numbers), numbers).collect()}
    rows = []
    for c in columns:
        r = figures.get(c)
        n = r["n_present"] if r else found[f"{c}__n"]
        rows.append((c, "number" if r else "text", n, found["_rows"] - n, found[f"{c}__distinct"],
                     *[r[f] if r else None for f in ("min", "q1", "median", "mean", "q3", "max")]))
    return df.sparkSession.createDataFrame(rows, FULL_SUMMARY_SCHEMA)


def distinct_counts(df: DataFrame, columns: dict[str, str], exact: bool = True,
                    rsd: float = 0.005) -> DataFrame:
    """Distinct values per column in one row, exact or by HyperLogLog++.

    ``columns`` maps output names to input columns.  The approximate form
    keeps a fixed-size sketch per column (relative standard deviation
    ``rsd``), so it needs no shuffle of the values at all.
    """
    if exact:
        aggs = [F.count_distinct(F.col(src)).alias(out) for out, src in columns.items()]
    else:
        aggs = [
            F.approx_count_distinct(F.col(src), rsd).cast("double").alias(out)
            for out, src in columns.items()
        ]
    return df.agg(*aggs)


def approx_quantiles(df: DataFrame, column: str, probs: list[float],
                     accuracy: int = 10_000) -> list[int]:
    """Greenwald-Khanna quantiles: rank error at most n / accuracy, merged per partition."""
    return df.agg(
        F.percentile_approx(F.col(column), [float(p) for p in probs], accuracy).alias("q")
    ).first()["q"]


QUALITY_CHECKS = [
    "rows", "null_rating", "nan_rating", "off_scale_rating", "null_rated_ts",
    "repeated_rows", "superseded_pairs", "unknown_movie", "no_release_year", "before_release",
]


def rating_quality_report(raw: DataFrame, clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Counts of each data problem in the raw rating events, one row per check.

    The raw checks come from one aggregation: the raw rows are grouped into
    distinct rows with their multiplicity (a partial aggregation, so repeats
    collapse map-side), and every count is a weighted sum over those.
    Superseded pairs are the valid rows less the rows of ``clean``, which
    holds one row per valid pair.  The catalog checks join the clean ratings
    to the catalog's (movie_id, release_year).
    """
    r = F.col("rating")
    per_row = raw.groupBy("user_id", "movie_id", "rating", "rated_ts").agg(
        F.count(F.lit(1)).alias("_c")
    )

    def weighted(cond):
        return F.sum(F.when(cond, F.col("_c")).otherwise(F.lit(0)))

    base = per_row.agg(
        F.sum("_c").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        weighted(r.isNull()).alias("null_rating"),
        weighted(r.isNotNull() & F.isnan(r)).alias("nan_rating"),
        weighted(r.isNotNull() & ~F.isnan(r) & ~mf.on_half_star_scale(r)).alias("off_scale_rating"),
        weighted(F.col("rated_ts").isNull()).alias("null_rated_ts"),
        weighted(invalid_reason(r, F.col("rated_ts")).isNull()).alias("_valid"),
    ).first()
    base = {name: n or 0 for name, n in base.asDict().items()}
    valid_pairs = clean.count()
    cat = catalog.select("movie_id", "release_year", F.lit(True).alias("_listed"))
    joined = attach(clean, cat, on="movie_id", how="left", stored=True)
    rel = joined.agg(
        F.count_if(F.col("_listed").isNull()).alias("unknown_movie"),
        F.count_if(F.col("_listed") & F.col("release_year").isNull()).alias("no_release_year"),
        F.count_if(mf.utc_year(F.col("rated_ts")) < F.col("release_year")).alias("before_release"),
    ).first()
    values = {
        "rows": base["rows"],
        "null_rating": base["null_rating"],
        "nan_rating": base["nan_rating"],
        "off_scale_rating": base["off_scale_rating"],
        "null_rated_ts": base["null_rated_ts"],
        "repeated_rows": base["rows"] - base["distinct_rows"],
        "superseded_pairs": base["_valid"] - valid_pairs,
        "unknown_movie": rel["unknown_movie"],
        "no_release_year": rel["no_release_year"],
        "before_release": rel["before_release"],
    }
    return raw.sparkSession.createDataFrame(
        [(k, int(values[k])) for k in QUALITY_CHECKS], "check string, n_rows bigint"
    )
