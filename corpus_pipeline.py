"""Turns the documents of a folder into token ids for training, in five stages.

Each stage is a function of ``(spark, docs, tables_dir)``. Its result is written as Parquet and read
again as the next stage's documents, so a lost executor or a stopped run repeats one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadledger.llm.personal_data import mask_personal_data
from leadledger.llm.quality_classifier import keep_good_documents
from leadledger.llm.queries import tokenizer_file
from leadledger.llm.sentencepiece_codec import piece_ids
from leadledger.llm.simhash_dedup import drop_near_duplicates
from leadledger.llm.source_mix import mixed_documents
from leadledger.llm.tables import bound_batches, read_table
from leadledger.session import output_dir


def _count_chars(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` as their texts are now."""
    return docs.withColumn("n_chars", F.char_length("text").cast("bigint"))


def drop_junk(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    bound_batches(spark)
    return keep_good_documents(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    bound_batches(spark)
    return drop_near_duplicates(docs)


def mask_people(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with personal data masked."""
    bound_batches(spark)
    return _count_chars(mask_personal_data(docs))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    return _count_chars(mixed_documents(docs))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of every document of the mix."""
    bound_batches(spark)
    ids = piece_ids(F.col("text"), tokenizer_file("piece_bpe_32k.model"))
    return docs.select("doc_id", "source", ids.alias("ids")).withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("quality classifier", drop_junk),
    ("near-duplicate removal", drop_copies),
    ("personal data", mask_people),
    ("source mix", mix),
    ("piece encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; every run writes folders of its own."""
    folder = output_dir(spark, "corpus_pipeline", uuid.uuid4().hex)
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
