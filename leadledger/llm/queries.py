"""The corpus operators applied to the tables of a folder: each takes ``(spark, tables_dir)``.

Tokenizer files come from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadledger.llm.document_fingerprints import hex_digits
from leadledger.llm.personal_data import find_personal_data, span_digests
from leadledger.llm.quality_classifier import classify_quality
from leadledger.llm.secret_scan import find_secrets, secret_digests
from leadledger.llm.sentencepiece_codec import encode_digests
from leadledger.llm.simhash_dedup import near_duplicate_groups
from leadledger.llm.source_mix import mix_sources
from leadledger.llm.tables import bound_batches, read_table
from leadledger.llm.token_counts import count_tokens
from leadledger.llm.url_filters import judge_pages
from leadledger.llm.vector_search import nearest_vectors

#: Host and path rules for pages.
ALLOWED = ("example.net/en/", "org/fr/")
BLOCKED = ("net/", "example.com/de/")


def tokenizer_file(name: str) -> bytes:
    """A tokenizer file, read where the query is built; tasks get its content."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages may be used, by rules and by the trust of their hosts."""
    return judge_pages(read_table(spark, tables_dir, "pages"), ALLOWED, BLOCKED)


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under the word tokenizer, and which exceed 2,048."""
    return count_tokens(read_table(spark, tables_dir, "documents"),
                        tokenizer_file("word_bpe_49k.json").decode())


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents hold personal data."""
    return span_digests(find_personal_data(read_table(spark, tables_dir, "documents")))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text that they decode to."""
    return encode_digests(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix with weights 5, 2 and 1 takes."""
    return mix_sources(read_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", hex_digits(F.col("fingerprint")).alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the quality classifier keeps."""
    return classify_quality(read_table(spark, tables_dir, "documents"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents hold passwords, keys and other secrets."""
    bound_batches(spark)
    return secret_digests(find_secrets(read_table(spark, tables_dir, "documents")))
