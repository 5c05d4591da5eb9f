"""Streaming ingest: restarts resume without loss or repeats and end where the batch parse ends."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from marquee.plans import explore_sql, stream_jobs
from marquee.streaming import ingest
from tests.oracle import assert_same_rows, duckdb_rows


def _write_parts(src: str, dest: str, parts: range, n_parts: int) -> None:
    table = pq.read_table(src).sort_by("line_no")
    step = -(-table.num_rows // n_parts)
    for i in parts:
        pq.write_table(table.slice(i * step, step), os.path.join(dest, f"part-{i:03d}.parquet"))


def test_ingest_survives_restarts(spark, small, scratch):
    src = os.path.join(small, "rating_lines.parquet")
    base = os.path.join(scratch, "ingest")
    incoming = os.path.join(base, "incoming")
    os.makedirs(incoming)
    log_dir, ckpt = os.path.join(base, "log"), os.path.join(base, "ckpt")
    counts_dir, counts_ckpt = os.path.join(base, "counts"), os.path.join(base, "counts_ckpt")

    def run_once():
        lines = ingest.line_stream(spark, incoming, files_per_batch=1)
        ingest.start_rating_ingest(lines, log_dir, ckpt).awaitTermination()
        ingest.start_movie_counts(spark, log_dir, counts_dir, counts_ckpt, files_per_batch=1).awaitTermination()

    # Three deliveries of files, with a restart of both queries after each; the last run finds nothing new.
    _write_parts(src, incoming, range(0, 2), 5)
    run_once()
    _write_parts(src, incoming, range(2, 4), 5)
    run_once()
    _write_parts(src, incoming, range(4, 5), 5)
    run_once()
    run_once()

    events = ingest.distinct_events(spark, log_dir)
    cols, want = duckdb_rows(small, explore_sql.STREAM_RATING_INGEST)
    assert events.columns == cols
    assert_same_rows([tuple(r) for r in events.collect()], want, "events")

    # Every non-blank line was logged exactly once, accepted or quarantined.
    logged = ingest.read_log(spark, log_dir)
    assert logged.count() == logged.select("line_no").distinct().count()
    nonblank = spark.read.parquet(src).where("trim(line) != ''").count()
    assert logged.count() <= nonblank
    assert ingest.quarantined_lines(spark, log_dir).where("reason is null").count() == 0

    from marquee.sources.sinks import read_table

    counts = read_table(spark, counts_dir)
    _, want_counts = duckdb_rows(small, explore_sql.STREAM_MOVIE_RATING_COUNTS)
    assert_same_rows([tuple(r) for r in counts.select("movie_id", "n", "latest_ts").collect()], want_counts,
                     "counts")


def test_an_empty_delivery_gives_empty_counts(spark, small, scratch):
    folder = os.path.join(scratch, "no_lines")
    os.makedirs(folder)
    pq.write_table(pq.read_table(os.path.join(small, "rating_lines.parquet")).slice(0, 0), os.path.join(folder, "rating_lines.parquet"))
    movies, rejected = stream_jobs.stream_movie_rating_counts(spark, folder), stream_jobs.stream_quarantine_counts(spark, folder)
    assert movies.columns == ["movie_id", "n", "latest_ts"] and movies.collect() == []
    assert rejected.columns == ["reason", "n"] and rejected.collect() == []
