"""Streaming jobs over the raw rating delivery of a data folder.

Each job keeps its line log, counts and checkpoints in a folder derived from
the delivery's path inside the session's checkpoint folder.  Calling a job
again therefore restarts the same queries: they resume from their committed
progress, read only what is new, and return the same final rows, also in a new
application.  A delivery that is one file starts afresh when the file is
replaced; one that is a folder goes on with the files added to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.plans.workspace import folder_key
from marquee.session import work_folder
from marquee.sources.sinks import committed_snapshots, file_version, read_table
from marquee.streaming import ingest


def _job_folder(spark: SparkSession, job: str, source: str) -> str:
    return work_folder(spark, f"streams/{job}/{folder_key(source + file_version(spark, source))}")


def _delivery(folder: str) -> str:
    return f"{folder.rstrip('/')}/rating_lines.parquet"


def run_rating_ingest(spark: SparkSession, source: str, files_per_batch: int | None = None) -> str:
    """Ingest every line now at ``source`` into its line log; return the log folder."""
    base = _job_folder(spark, "rating_ingest", source)
    lines = ingest.line_stream(spark, source, files_per_batch)
    query = ingest.start_rating_ingest(lines, f"{base}/log", f"{base}/checkpoint")
    query.awaitTermination()
    return f"{base}/log"


def run_movie_counts(spark: SparkSession, source: str, files_per_batch: int | None = None) -> str:
    """Bring the per-movie counts over ``source``'s line log up to date; return their table."""
    log_dir = run_rating_ingest(spark, source, files_per_batch)
    base = _job_folder(spark, "movie_rating_counts", source)
    query = ingest.start_movie_counts(
        spark, log_dir, f"{base}/counts", f"{base}/checkpoint", files_per_batch
    )
    query.awaitTermination()
    return f"{base}/counts"


def run_quarantine_counts(spark: SparkSession, source: str, files_per_batch: int | None = None) -> str:
    """Bring the per-reason counts of quarantined lines up to date; return their table."""
    log_dir = run_rating_ingest(spark, source, files_per_batch)
    base = _job_folder(spark, "quarantine_counts", source)
    query = ingest.start_quarantine_counts(
        spark, log_dir, f"{base}/counts", f"{base}/checkpoint", files_per_batch
    )
    query.awaitTermination()
    return f"{base}/counts"


def _counts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest counts at ``path``; no rows if nothing has arrived yet."""
    return read_table(spark, path) if committed_snapshots(spark, path) else spark.createDataFrame([], schema)


def stream_rating_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct typed events of the delivery, ingested as a restartable stream."""
    return ingest.distinct_events(spark, run_rating_ingest(spark, _delivery(folder)))


def stream_movie_rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of distinct delivered events and latest rating time per movie."""
    return _counts(spark, run_movie_counts(spark, _delivery(folder)), "movie_id bigint, n bigint, latest_ts bigint")


def stream_quarantine_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of rejected delivery lines per reason, read from the ingest's line log."""
    return _counts(spark, run_quarantine_counts(spark, _delivery(folder)), "reason string, n bigint")
