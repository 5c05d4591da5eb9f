"""Readers, parsers and validators for the raw tables, and the table sinks.

Every parser returns two DataFrames: the accepted typed rows and the rejected
rows with a ``reason``, so bad input is quarantined rather than silently lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
