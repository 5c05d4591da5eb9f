"""The operators applied to the tables of a data folder; each job takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    exact_copies,
    fingerprints,
    licenses,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    resampling,
    sharding,
    substrings,
    token_files,
    toxicity,
)
from marquee.llm.store import stored
from marquee.session import fresh_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of all documents and of their edited texts, and how alike they are."""
    found = fingerprints.fingerprint_neighbours(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_chars", F.lower(F.hex("edited")).alias("edited_sha256"), "fingerprint",
                        "edited_fingerprint", "near_edited", "near_next")


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses to earlier documents, and a hash of what it keeps."""
    found = substrings.remove_repeats(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents with the licence it names."""
    return licenses.find_licenses(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Which part of which document lies where in which training sequence, measured in bytes of text.

    A sequence holds one document of each source and of each near-duplicate group.
    """
    docs = _table(spark, folder, "documents")
    groups = near_duplicates.near_duplicates(docs).groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    sized = docs.select("doc_id", "source", F.octet_length("text").alias("bytes")).join(groups, "doc_id", "left")
    return packing.pack_documents(stored(sized, "document_sizes"), "bytes", cluster="component_id")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back, and tell where each document's ids lie."""
    path = fresh_folder(spark, "llm/token_files")
    token_files.write_token_files(_table(spark, folder, "documents"), path, token_files.default_tokenizer())
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    return sharding.shuffle_into_shards(_table(spark, folder, "documents")).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents repeated so that large sources weigh less, in random order."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return neighbours.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document and whether it is the one to keep."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents; a quarter of them, by a hash of the id, is held out of learning."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    return model.score(docs).select("doc_id", held_out.alias("held_out"), "score",
                                    (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn for the likeness of their words to the benchmark's texts."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and whether it is the one to keep."""
    found = exact_copies.exact_copies(_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
