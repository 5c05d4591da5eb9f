"""A job's view of one data folder: raw tables in, validated and featured tables out.

Cleaned tables are computed once per workspace and stored as snapshots
under the output folder, which both cuts the lineage of later plans and
leaves the tables for other jobs to read.

``Workspace.open`` hands every job of a session the same workspace for a
folder as long as the raw files are unchanged, so the cleaned tables are
derived once and read by all later jobs.  The raw files are
identified by path, length and modification time; a new or rewritten file
gives a new workspace that derives its tables afresh.
"""

from __future__ import annotations

import hashlib
import threading
from collections.abc import Callable
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import features
from marquee.session import work_folder
from marquee.sources import catalog as catalog_src
from marquee.sources import ratings as ratings_src
from marquee.sources import read_raw, survey
from marquee.sources.sinks import write_table

# The raw tables a workspace reads.
RAW_TABLES = ["movie_ratings", "movie_lines", "rating_lines", "height_survey"]

# Per (application, session, folder, output folder): the raw files' fingerprint and the workspace.
_OPEN: dict[tuple, tuple[tuple, "Workspace"]] = {}
_LOCK = threading.Lock()


def folder_key(path: str) -> str:
    """A short name for a path, the same in every application."""
    return hashlib.sha256(path.rstrip("/").encode("utf-8")).hexdigest()[:16]


def input_fingerprint(spark: SparkSession, folder: str, names: list[str] = RAW_TABLES) -> tuple:
    """(path, length, modification time) of every file of the named raw tables.

    Listing is a metadata call on the file system; no data is read.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            continue
        files = fs.listFiles(path, True)
        while files.hasNext():
            st = files.next()
            found.append((st.getPath().toString(), int(st.getLen()), int(st.getModificationTime())))
    return tuple(sorted(found))


class Workspace:
    """Raw tables of ``folder`` and the tables derived from them.

    ``out_dir`` is where stored tables go; by default each data folder has its
    own inside the work folder.  Every stored table keeps older snapshots and
    readers see the newest, so a rerun replaces a table without removing any
    file.
    """

    def __init__(self, spark: SparkSession, folder: str, out_dir: str | None = None):
        self.spark = spark
        self.folder = folder
        self.out_dir = (out_dir or work_folder(spark, f"tables/{folder_key(folder)}")).rstrip("/")

    @classmethod
    def open(cls, spark: SparkSession, folder: str, out_dir: str | None = None) -> "Workspace":
        """The session's workspace for ``folder``, shared while its raw files are unchanged."""
        place = (spark.sparkContext.applicationId, id(spark), folder.rstrip("/"), out_dir)
        fingerprint = input_fingerprint(spark, folder)
        with _LOCK:
            known = _OPEN.get(place)
            if known is None or known[0] != fingerprint:
                # New or changed raw files: the earlier workspace of this folder is dropped.
                known = _OPEN[place] = (fingerprint, cls(spark, folder, out_dir))
            return known[1]

    def memo(self, key: Any, build: Callable[[], Any]) -> Any:
        """``build()`` computed once per workspace under ``key``."""
        cache = self.__dict__.setdefault("_memo", {})
        if key not in cache:
            cache[key] = build()
        return cache[key]

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as the newest snapshot of table ``name`` and read it back."""
        return write_table(df, self.path(name))

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.folder, name)

    def has_raw(self, name: str) -> bool:
        """Whether the folder holds the raw table ``name``."""
        return bool(input_fingerprint(self.spark, self.folder, [name]))

    def _quarantine(self, rejected: DataFrame, source: str) -> None:
        self.__dict__.setdefault("_rejected", {})[source] = self.store(rejected, f"quarantine/{source}")

    def rejected(self, source: str) -> DataFrame:
        """The stored quarantine of one raw table: its rejected rows with a ``reason``."""
        parents = {"movie_lines": "parsed_movies", "movie_ratings": "clean_ratings",
                   "rating_lines": "delivery", "height_survey": "survey"}
        getattr(self, parents[source])
        return self.__dict__["_rejected"][source]

    # ---- catalog ---------------------------------------------------------
    @cached_property
    def parsed_movies(self) -> DataFrame:
        movies, rejected = catalog_src.parse_movie_lines(self.raw("movie_lines"))
        self._quarantine(rejected, "movie_lines")
        return self.store(movies, "parsed_movie_lines")

    @cached_property
    def catalog(self) -> DataFrame:
        return self.store(catalog_src.current_catalog(self.parsed_movies), "current_catalog")

    # ---- ratings ---------------------------------------------------------
    @cached_property
    def clean_ratings(self) -> DataFrame:
        clean, rejected = ratings_src.clean_movie_ratings(self.raw("movie_ratings"))
        self._quarantine(rejected, "movie_ratings")
        return self.store(clean, "clean_movie_ratings")

    @cached_property
    def delivery(self) -> DataFrame:
        accepted, rejected = ratings_src.parse_rating_lines(self.raw("rating_lines"))
        self._quarantine(rejected, "rating_lines")
        return self.store(accepted, "parsed_rating_lines")

    @cached_property
    def merged_ratings(self) -> DataFrame:
        merged = ratings_src.merge_rating_delivery(self.clean_ratings, self.delivery)
        return self.store(merged, "merged_ratings")

    # ---- features --------------------------------------------------------
    @cached_property
    def featured(self) -> DataFrame:
        """Ratings with features, joined from the stored ratings and catalog wherever they are read.

        Titles and genres repeated for every rating would take far more room than the ratings.
        """
        return features.featured_ratings(self.clean_ratings, self.catalog)

    @cached_property
    def stored_featured(self) -> DataFrame:
        """The same rows as a table for other jobs to read."""
        return self.store(self.featured, "featured_ratings")

    @cached_property
    def genre_long(self) -> DataFrame:
        return features.genre_long(self.featured)

    # ---- survey ----------------------------------------------------------
    @cached_property
    def survey(self) -> DataFrame:
        kept, rejected = survey.load_height_survey(self.raw("height_survey"))
        self._quarantine(rejected, "height_survey")
        return self.store(kept, "height_survey")
