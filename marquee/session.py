"""Session-level helpers: the shared work folder, lineage cuts and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Tables at or below this many rows, and within the byte budget below, may be
# broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000
# Estimated in-memory size a broadcast table may reach: 64 MiB.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# The same for a table with a row per movie, which spares the far more numerous ratings a shuffle.
MOVIE_BROADCAST_BYTES = 2 * DEFAULT_BROADCAST_BYTES


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local-mode session without the setting, a fresh temporary folder is
    created and registered, since there every task runs on this machine.  A
    cluster session without the setting is an error: a machine-local folder
    would not be visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="marquee-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
    )


def work_folder(spark: SparkSession, job: str) -> str:
    """A folder for a job's stored tables that stays the same when the application restarts.

    Spark gives every application a new subfolder of the configured checkpoint
    folder; stored tables and stream progress lie beside these subfolders.
    """
    root = checkpoint_root(spark).rstrip("/").rpartition("/")[0]
    return f"{root}/marquee-tables/{job}"


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, inside the checkpoint folder."""
    return f"{work_folder(spark, job)}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the reliable checkpoint folder and return it.

    The result survives executor loss (it is stored, not cached) and keeps the
    physical partitioning of ``df``, so later joins and aggregations on the
    same keys need no new exchange.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; stops counting past the limit."""
    return df.limit(limit + 1).count() <= limit


# Estimated bytes of one value, by Spark type name; Spark uses these sizes for
# plan statistics.  Strings and binaries count 20 bytes, nested values 100.
_TYPE_BYTES = {"boolean": 1, "byte": 1, "short": 2, "integer": 4, "float": 4, "date": 4,
               "long": 8, "double": 8, "timestamp": 8, "timestamp_ntz": 8, "decimal": 16,
               "string": 20, "binary": 20}


def row_width(df: DataFrame) -> int:
    """Estimated bytes per row: a size per column by its type, plus a row header."""
    return 16 + sum(_TYPE_BYTES.get(f.dataType.typeName(), 100) for f in df.schema.fields)


def broadcast_row_limit(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                        max_bytes: int = DEFAULT_BROADCAST_BYTES) -> int:
    """How many rows of ``df`` fit both the row limit and the byte budget."""
    return max(0, min(max_rows, max_bytes // row_width(df)))


def attach(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "left",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    stored: bool = False,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Join ``small`` onto ``big``, broadcasting ``small`` only when its size is checked.

    Unless ``stored`` says ``small`` is already a stored table or checkpoint,
    it is checkpointed first, so the row-count check and the join read the
    same materialized rows instead of computing them twice.  The check counts
    rows up to the smaller of the row limit and the byte budget divided by the
    estimated row width, and stops there.  Beyond it the join is left to
    Spark's shuffle join, where adaptive execution splits skewed keys.
    """
    if not stored:
        small = cut_lineage(small)
    limit = broadcast_row_limit(small, max_broadcast_rows, max_broadcast_bytes)
    if limit > 0 and row_count_at_most(small, limit):
        small = F.broadcast(small)
    return big.join(small, on=on, how=how)
