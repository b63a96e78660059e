"""From raw documents to packed training sequences.

Each stage works on all documents that the one before it kept, written as
Parquet in between, so a stage that fails can start again from its input:

1. a quality classifier drops poor documents;
2. of documents with equal texts, one stays;
3. of near duplicates (80% of their five-word shingles in common), one stays;
4. the sources are mixed to their target weights, repeating or leaving out documents;
5. the mix is cut and packed into sequences of 2048 tokens.

``run(spark, folder)`` applies them to the stored documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ontime.llm.exact_dedup import drop_duplicates
from ontime.llm.mixing import mix_documents
from ontime.llm.packing import TOKENIZER, pack_documents
from ontime.llm.quality import drop_poor_documents
from ontime.llm.shared import stored, table
from ontime.llm.shingle_join import drop_near_duplicates


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, trained on the stored labels, accepts."""
    return drop_poor_documents(docs, table(spark, folder, "labels"))


def exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document per text."""
    return drop_duplicates(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document per group of near duplicates."""
    return drop_near_duplicates(docs)


def mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them, shuffled."""
    return mix_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents with their token ids and their place in a sequence."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("quality", quality),
    ("exact_duplicates", exact_duplicates),
    ("near_duplicates", near_duplicates),
    ("mixture", mixture),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed pieces of all stored documents that pass the stages."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
