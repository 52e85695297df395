"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data folder) and works on all that the stage before
it kept. The result of each is written as Parquet and read again, so a lost
executor costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from wellspring.llm.line_chunks import remove_repeated_lines
from wellspring.llm.mixing import mixed_copies
from wellspring.llm.near_duplicates import near_duplicates
from wellspring.llm.packing import pack_documents
from wellspring.llm.toxicity import learn_toxicity, score_toxicity
from wellspring.session import storage_root
from wellspring.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not more likely toxic than clean: all of them if there are no labels to learn from."""
    model = learn_toxicity(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model).where("toxicity <= 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the passages of several lines that occurred before."""
    return remove_repeated_lines(docs).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id.

    Documents without a doc_id stay. Rows that repeat a doc_id stay or go together.
    """
    dropped = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A row for each copy that the mix of sources takes."""
    return mixed_copies(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of documents in each training sequence."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the last one's result."""
    folder = f"{storage_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
