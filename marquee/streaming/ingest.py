"""Structured Streaming ingestion of raw rating deliveries.

A delivery of ``user_id::movie_id::rating::rated_ts`` lines is read as a
stream of Parquet files and parsed with the same row-wise plan as the batch
parser (:func:`marquee.sources.ratings.tag_rating_lines`).  Every parsed line
goes to one Parquet *line log*, partitioned by ``status``:

* ``status=accepted`` holds the accepted events, one row per line, and
* ``status=rejected`` is the quarantine, with each line's text and reason.

The log is written by Spark's file sink, whose commit log under
``_spark_metadata`` makes each micro-batch visible exactly once: a batch
re-run after a crash replaces its uncommitted files instead of adding rows.
Together with the query's checkpoint, stopping and restarting at any point
neither loses nor repeats a line.

Distinct events are the compacted view of the log
(:func:`distinct_events`): one row per (user_id, movie_id, rating,
rated_ts) with the smallest line number carrying it.  The running per-movie
counts (:func:`start_movie_counts`) are a second stream over the log that
drops repeated events with streaming state and keeps one count row per
movie.

State size: the count stream's de-duplication state holds one key per
distinct event.  On a cluster, use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``) so that state lives on
executor disk rather than in the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.sources.ratings import RATING_COLUMNS, tag_rating_lines
from marquee.sources.sinks import write_table

LINE_SCHEMA = "line_no bigint, line string"

LOG_SCHEMA = (
    "line_no bigint, line string, user_id bigint, movie_id bigint, rating double, "
    "rated_ts bigint, reason string, status string"
)

EVENT_KEY = list(RATING_COLUMNS)

ACCEPTED, REJECTED = "accepted", "rejected"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def source_glob(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts for ``path``.

    A folder is used as it is.  A single file becomes a one-file glob (its
    last character in brackets), since the stream source lists folders and
    globs, not plain files.
    """
    fs, hpath = _hadoop_path(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        stem = path.rstrip("/")
        return f"{stem[:-1]}[{stem[-1]}]"
    return path


def line_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the ``(line_no, line)`` Parquet files at ``path`` (a folder or one file).

    ``files_per_batch`` caps the files read per micro-batch; files are taken
    oldest first, so a delivery written in line order is read in that order.
    """
    reader = spark.readStream.schema(LINE_SCHEMA).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(source_glob(spark, path))


def tagged_lines(lines: DataFrame) -> DataFrame:
    """Parse a batch or stream of lines into the log's rows, with ``status``."""
    return tag_rating_lines(lines).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED))
    )


def start_rating_ingest(
    lines: DataFrame, log_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start the ingest stream from streaming ``lines`` into the line log at ``log_dir``.

    With ``available_now`` the query reads what is there, in as many
    micro-batches as the source options give, and stops; otherwise it keeps
    running and picks up new files as they land.
    """
    writer = (
        tagged_lines(lines)
        .writeStream.format("parquet")
        .partitionBy("status")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(log_dir)


def read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """The committed rows of the line log (the file sink's commit log is honoured)."""
    return spark.read.schema(LOG_SCHEMA).parquet(log_dir)


def accepted_events(spark: SparkSession, log_dir: str) -> DataFrame:
    """Accepted lines of the log, one row per line, repeats included."""
    return read_log(spark, log_dir).where(F.col("status") == ACCEPTED).select("line_no", *EVENT_KEY)


def quarantined_lines(spark: SparkSession, log_dir: str) -> DataFrame:
    """Rejected lines of the log with their reasons."""
    return (
        read_log(spark, log_dir)
        .where(F.col("status") == REJECTED)
        .select("line_no", "line", "reason")
    )


def distinct_events(spark: SparkSession, log_dir: str) -> DataFrame:
    """One row per distinct accepted event, with the smallest line number carrying it.

    A single ``min`` aggregation, so repeats collapse map-side before the
    shuffle.
    """
    return (
        accepted_events(spark, log_dir)
        .groupBy(*EVENT_KEY)
        .agg(F.min("line_no").alias("first_line_no"))
    )


def movie_counts(events: DataFrame) -> DataFrame:
    """Per movie: the number of distinct events and the latest rating time among them."""
    return (
        events.dropDuplicates(EVENT_KEY)
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("n"), F.max("rated_ts").alias("latest_ts"))
    )


def start_movie_counts(
    spark: SparkSession,
    log_dir: str,
    counts_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the running per-movie counts over the line log at ``log_dir``.

    Each micro-batch writes the whole count table (one row per movie) as a
    new snapshot of the stored table at ``counts_dir``; readers take the
    newest.  The table is bounded by the number of movies, not by events.
    """
    reader = spark.readStream.schema(LOG_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    events = reader.parquet(log_dir).where(F.col("status") == ACCEPTED).select(*EVENT_KEY)

    def store(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, counts_dir)

    writer = (
        movie_counts(events)
        .writeStream.outputMode("complete")
        .foreachBatch(store)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def quarantine_counts(rejected: DataFrame) -> DataFrame:
    """Per reason: the number of rejected lines."""
    return rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))


def start_quarantine_counts(
    spark: SparkSession,
    log_dir: str,
    counts_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the running count of quarantined delivery lines per reason over the line log.

    The log holds every line exactly once, so the count needs no
    de-duplication state: the streaming aggregation keeps one running count
    per reason.  Each micro-batch writes the whole (small) table as a new
    snapshot at ``counts_dir``; a restart resumes from the checkpoint.
    """
    reader = spark.readStream.schema(LOG_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    rejected = reader.parquet(log_dir).where(F.col("status") == REJECTED).select("reason")

    def store(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, counts_dir)

    writer = (
        quarantine_counts(rejected)
        .writeStream.outputMode("complete")
        .foreachBatch(store)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
