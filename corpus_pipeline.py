"""From raw documents to packed training sequences.

Each stage works on every document that the one before it kept, and its output is
written before the next one starts, so that a lost executor repeats one stage at most.
Extra columns are carried along; one that is named like a stage's finding (``kept``,
``spans``, ``lang_pred``) takes that finding's value. An empty table gives no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classwatch.llm import jaccard_join, language_id, packing, secret_scan
from classwatch.llm import quality_rules as rules
from classwatch.sources.sinks import publish
from classwatch.sources.tables import read_table


def drop_poor_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that pass the word, repetition and compression rules."""
    judged = rules.judge(docs)
    return judged.where("kept").select(docs.columns)


def drop_without_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents in a language that the labelled ones teach."""
    found = language_id.identify(docs, language_id.fit(docs))
    return found.where(F.col("lang_pred") != language_id.UNKNOWN).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of similar ones, and those without an id.

    All rows of a kept id stay.
    """
    grouped = jaccard_join.similar_groups(docs)
    kept = grouped.where("doc_id is null or doc_id = component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mark."""
    clean = secret_scan.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.sequences(docs, "doc_id", F.octet_length("text"))


STAGES = [
    ("quality rules", drop_poor_quality),
    ("language ID", drop_without_language),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("secret scans", redact_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = publish(spark, stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
