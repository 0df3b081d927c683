"""Finding license phrases and notices in texts with DataFrame functions alone.

Every two consecutive words are hashed and joined to the positions where license
templates have the same two words. The difference of both positions is the diagonal of
a hit: hits of one template on one diagonal stand as they do in the template. A short
phrase is found where its diagonal has all of its word pairs. A longer notice may have
words added or left out, which moves the later hits to a neighbouring diagonal, so
diagonals at most ``MAX_SHIFT`` apart are merged, and the merged span is accepted when
it holds most of the notice within little more than its length.

The templates are a constant of this module and are broadcast. A null or empty text has
no words and no labels; repeated rows are scanned each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: What stands between words, after lower-casing.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases that must match word for word, with the license that they name.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Opening words of common license notices.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0 you may not use this file except in compliance": "apache",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu": "gpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons attribution": "cc-by",
}
MAX_SHIFT = 3
MIN_COVERAGE = 0.7


#: Hash of the word at ``pos`` and the one after it, null for the last word.
PAIR = "if(pos + 1 < size(words), xxhash64(word, get(words, pos + 1)), null) as pair"


def template_pairs(spark: SparkSession) -> DataFrame:
    """(template, label, exact, n_pairs, at, pair) for every word pair of every template."""
    known = [(text, label, True) for text, label in PHRASES.items()] + [(text, label, False) for text, label in NOTICES.items()]
    rows = F.array(*[F.struct(F.lit(t).alias("template"), F.lit(x).alias("label"), F.lit(e).alias("exact")) for t, x, e in known])
    texts = spark.range(1).select(F.inline(rows)).withColumn("words", F.split("template", " "))
    pairs = texts.select("*", F.posexplode("words").alias("pos", "word")).where("pos + 1 < size(words)")
    return pairs.select("template", "label", "exact", F.expr("size(words) - 1 as n_pairs"), F.col("pos").alias("at"), F.expr(PAIR))


def scan(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its word count, the places of known phrases and all license labels.

    ``score`` is the largest share of a template that was found, 0 without a label.
    """
    row = F.monotonically_increasing_id().alias("row")
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text).cast("string"), F.lit(""))), BETWEEN), "")
    split = docs.select(row, F.col(id_column).alias("id"), words.alias("words"))
    pairs = split.select("*", F.posexplode_outer("words").alias("pos", "word"))
    pairs = pairs.select("row", "id", F.size("words").alias("n_words"), "pos", F.expr(PAIR))
    hits = pairs.join(F.broadcast(template_pairs(docs.sparkSession)), "pair", "left")
    hits = hits.where("template is not null or coalesce(pos, 0) = 0")

    votes = hits.groupBy("row", "id", "n_words", "template", "label", "exact", "n_pairs", (F.col("pos") - F.col("at")).alias("diagonal"))
    votes = votes.agg(F.count("template").alias("votes"), F.min("pos").alias("first"), F.max("pos").alias("last"))
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(order) > MAX_SHIFT)
    spans = votes.withColumn("starts", F.coalesce(apart, F.lit(True)).cast("int"))
    spans = spans.withColumn("span", F.sum("starts").over(order))
    spans = spans.groupBy("row", "id", "n_words", "template", "label", "exact", "n_pairs", "span").agg(
        F.sum("votes").alias("votes"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    coverage = F.least(F.col("votes") / F.col("n_pairs"), F.lit(1.0))
    close = F.col("last") - F.col("first") + 1 <= F.col("n_pairs") * 1.25 + MAX_SHIFT
    found = F.when(F.col("exact"), F.col("votes") == F.col("n_pairs")).otherwise((coverage >= MIN_COVERAGE) & close)
    phrase = F.col("exact") & found

    def labels(where: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(where, F.col("label")))), ",")

    return (
        spans.groupBy("row", "id")
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            F.count(F.when(phrase, True)).alias("n_base"),
            F.min(F.when(phrase, F.col("first"))).cast("long").alias("first_word"),
            F.max(F.when(phrase, F.col("first"))).cast("long").alias("last_word"),
            labels(phrase).alias("base_labels"),
            labels(found).alias("labels"),
            F.coalesce(F.max(F.when(found, coverage)), F.lit(0.0)).alias("score"),
        )
        .drop("row")
        .withColumnRenamed("id", id_column)
    )
