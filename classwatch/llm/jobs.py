"""Corpus jobs: one function of (spark, tables_dir) per operator, over its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classwatch.llm import (
    collocations,
    embedding_dedup,
    jaccard_join,
    language_id,
    license_scan,
    main_text,
    packing,
    piece_encoder,
    quality_model,
    secret_scan,
)
from classwatch.llm import hard_negatives as negatives
from classwatch.llm import quality_rules as rules
from classwatch.sources.sinks import publish
from classwatch.sources.tables import read_table


def fold(key: str, folds: int) -> Column:
    """The fold of a row: a checksum of its key as text, so that it never depends on order or partitions."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts, repetition and the compression verdict of every document."""
    docs = read_table(spark, tables_dir, "documents")
    judged = rules.judge(docs, keep=["doc_id"])
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio"
    )


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 3) == 1
    model = language_id.fit(docs.where(~held_out))
    found = language_id.identify(docs, model, keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "lang_set")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a shingle similarity of 0.75 or more."""
    return jaccard_join.similar_groups(read_table(spark, tables_dir, "documents"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of known secret forms and the spans of all secrets in every document."""
    found = secret_scan.scan(read_table(spark, tables_dir, "documents"), keep=["doc_id"])
    joined = "array_join(transform({}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')"
    return found.select(
        "doc_id",
        *[F.expr(f"size(filter(spans, x -> x.kind = '{k}'))").cast("long").alias(f"n_{k}") for k in secret_scan.KINDS],
        F.sha2(F.expr(joined.format("filter(spans, x -> x.kind != 'entropy')")), 256).alias("base_sha256"),
        F.expr(joined.format("spans")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into byte sequences of 2,048 to 32,768 positions."""
    return packing.sequences(read_table(spark, tables_dir, "documents"), "doc_id", F.octet_length("text"))


def licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan.scan(read_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    measured = publish(spark, quality_model.features(docs, keep=["doc_id"]), "quality-features")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    held_out = fold("doc_id", 4) == 2
    model = quality_model.fit(measured.join(labels.where(~held_out), "doc_id"), "quality", "doc_id")
    scored = quality_model.score(measured, model, ["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors linked by a cosine of 0.95 or more, and one to keep of each group."""
    return embedding_dedup.near_duplicates(read_table(spark, tables_dir, "embeddings"))


def encoded_documents(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """The SentencePiece ids of every document, with the model in the folder that TOKENIZER_DIR names."""
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = piece_encoder.Vocabulary.load(spark, path)
    encoded = piece_encoder.encode(read_table(spark, tables_dir, "documents"), vocabulary, keep=["doc_id"])
    return encoded.select("doc_id", F.size("pieces").alias("n_pieces"), "exact", "pieces")


def phrases(spark: SparkSession, tables_dir: str, top: int = 2000) -> DataFrame:
    """The best collocations of two and three words in every language."""
    frequent = collocations.frequent_phrases(read_table(spark, tables_dir, "documents"))
    best = collocations.ranked(frequent, top)
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three hard negatives for every positive of every fiftieth vector.

    A seventh of the labels are shifted by one, as wrong labels for the mining to cope with.
    """
    vectors = read_table(spark, tables_dir, "embeddings")
    shifted = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.mine(vectors.withColumn("label", shifted), F.col("id") % 50 == 0)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract(read_table(spark, tables_dir, "pages"), keep=["page_id", "url"])
