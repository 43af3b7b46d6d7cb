"""Corpus preparation from raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage before it kept. Its
result is written as Parquet to the shared checkpoint folder and read again by the next stage.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import line_dedup, near_duplicates, packing, quality_rules, source_mixing
from tessera.llm.tables import read_table
from tessera.session import checkpoint_root


def reject_junk(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good_documents(docs, read_table(spark, data_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document holds."""
    return line_dedup.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.keep_one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them."""
    return source_mixing.mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document in the training sequences."""
    return packing.pack_sequences(source_mixing.word_sizes(docs).select("doc_id", F.col("size").alias("length")))


STAGES = [
    ("quality rules", reject_junk),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed sequences."""
    docs = read_table(spark, data_dir, "documents")
    root = posixpath.join(checkpoint_root(spark), "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        path = posixpath.join(root, str(number))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
