"""One runner per operator: it applies the operator to the whole table of a data folder.

The runners return digests of the operators' results (ids, counts, hashes), which
are small enough to compare between runs; the operators themselves return texts,
spans and tokens.
"""

from __future__ import annotations

import os
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.llm.filter_audit import count_failures, filter_interactions
from wellspring.llm.licenses import license_summary, scan_licenses
from wellspring.llm.line_chunks import remove_repeated_lines
from wellspring.llm.mixing import mix_sources
from wellspring.llm.near_duplicates import near_duplicates
from wellspring.llm.packing import pack_documents
from wellspring.llm.repeated_passages import remove_repeated_passages
from wellspring.llm.repeated_text import remove_repeated_text
from wellspring.llm.surrogates import replace_personal_data
from wellspring.llm.toxicity import held_out, learn_toxicity, score_toxicity
from wellspring.llm.vector_duplicates import near_duplicate_vectors
from wellspring.llm.vector_search import top_k, whole_vectors
from wellspring.session import storage_root
from wellspring.sources.tables import read_table, table_path


def run_top_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches, by whole-number inner product, of every vector whose id is divisible by 20."""
    vectors = whole_vectors(read_table(spark, data_dir, "embeddings"))
    return top_k(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and approximate notices of every document."""
    return license_summary(scan_licenses(read_table(spark, data_dir, "documents")))


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model learned from labels outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, learn_toxicity(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by four-word shingles at 80 % similarity."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=4, percent=80)


def run_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of 150 % of all documents takes from each."""
    mixed = mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", *(F.col(f"mix_{c}").alias(c) for c in ("size", "source_size", "target", "taken")))


def run_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that each document loses because a passage of several lines occurred before."""
    kept = remove_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "lines_removed", F.octet_length("text").cast("long").alias("kept_bytes"), F.sha2("text", 256).alias("kept_sha256"))


def run_near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at cosine 0.95."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with surrogates for personal data and secrets.

    The secret key comes from ``SURROGATE_KEY``. Without it each run has its own, and nobody can repeat the surrogates.
    """
    key = os.environ.get("SURROGATE_KEY", "").encode() or secrets.token_bytes(32)
    return replace_personal_data(read_table(spark, data_dir, "documents"), key)


def run_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes that each document loses because 200 bytes around them occur elsewhere too."""
    kept = remove_repeated_text(read_table(spark, data_dir, "documents"), size=200)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each document loses because a window of 35 words around them occurs elsewhere too."""
    kept = remove_repeated_passages(read_table(spark, data_dir, "documents"), size=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def run_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each source, at every step of each of their orders."""
    folder = f"{storage_root(spark)}/corpus/filter_audit/{uuid.uuid4().hex}"
    return filter_interactions(count_failures(spark, table_path(data_dir, "documents"), read_table(spark, data_dir, "labels"), folder))
