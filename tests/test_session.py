"""Size-checked broadcasts: row widths, row limits and the fallback join."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee import session


def test_row_limit_follows_the_byte_budget(spark):
    narrow = spark.range(3).select(F.col("id").alias("k"), F.lit(1.0).alias("b0"))
    wide = narrow.select("k", *[F.lit(float(i)).alias(f"b{i}") for i in range(31)])
    assert session.row_width(narrow) == 16 + 8 + 8
    assert session.row_width(wide) == 16 + 8 + 31 * 8
    assert session.broadcast_row_limit(wide, max_rows=10**9, max_bytes=272 * 1000) == 1000
    assert session.broadcast_row_limit(narrow, max_rows=5, max_bytes=10**9) == 5


def test_attach_joins_the_same_rows_either_way(spark):
    big = spark.range(100).select((F.col("id") % 7).alias("k"), F.col("id").alias("v"))
    small = spark.range(5).select(F.col("id").alias("k"), (F.col("id") * 10).alias("w"))
    rows = lambda df: sorted(tuple(r) for r in df.collect())
    broadcast = session.attach(big, small, on="k", how="left")
    # A zero byte budget fails the size check, so the join is left to a shuffle join.
    shuffled = session.attach(big, small, on="k", how="left", max_broadcast_bytes=0)
    assert rows(broadcast) == rows(shuffled)
    assert "BroadcastHashJoin" in broadcast._jdf.queryExecution().executedPlan().toString()
