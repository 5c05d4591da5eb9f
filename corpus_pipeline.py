"""From raw documents to packed training sequences in five stages.

Each stage reads what the one before it kept and writes a table.  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.mixing import mix_sources
from marquee.llm.near_duplicates import near_duplicates
from marquee.llm.packing import pack_documents
from marquee.llm.store import stored
from marquee.llm.substrings import remove_repeats
from marquee.llm.toxicity import THRESHOLD, fit_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from all labels, doesn't reject."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    rejected = model.score(docs).where(F.col("score") >= THRESHOLD).select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    others = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds; texts without such passages stay as they are.

    A document that consists of such passages alone goes.
    """
    cut = remove_repeats(docs).where("n_removed > 0").select("doc_id", F.col("kept").alias("_left"))
    text = F.coalesce("_left", "text")
    changed = docs.join(cut.hint("shuffle_hash"), "doc_id", "left").where("_left is null or _left != ''")
    length = F.when(F.col("_left").isNull(), F.col("n_chars")).otherwise(F.length("_left")).cast(docs.schema["n_chars"].dataType)
    return changed.withColumns({"text": text, "n_chars": length}).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that each source's share goes with the root of its bytes."""
    return mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document in the training sequences, measured in bytes of text.

    Near duplicates are gone by now, so equal texts are all the copies there are.
    """
    return pack_documents(docs.withColumn("bytes", F.octet_length("text")), "bytes")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage's table is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
