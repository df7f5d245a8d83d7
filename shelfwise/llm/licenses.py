"""License scan by diagonal voting.

Rolling hashes of k words of every document are joined with the places of the
same hashes in license templates.  Each match votes for a diagonal: its place
in the document minus its place in the template.  A verbatim quotation puts
all its votes on one diagonal; inserted or dropped words move the rest to
neighbouring ones, which are merged before the span is verified by the share
of the template that it covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GRAM = 3

#: Phrases that count only word for word.
PHRASES: tuple[tuple[str, str], ...] = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

#: Passages of license texts and notices, which may be quoted with small changes; at most 64 places each.
PASSAGES: tuple[tuple[str, str], ...] = (
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("gpl", "redistribute it and or modify it under the terms of the gnu general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"
            " and associated documentation files"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"
            " provided that the following conditions are met"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
)


def _words(text: str):
    # Of other letters only the Kelvin sign has an ASCII lower case; a letter that has none takes its place.
    lowered = F.lower(F.replace(F.coalesce(F.col(text), F.lit("")), F.lit("\u212a"), F.lit("\u0138")))
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _grams(words: str):
    return F.expr(f"""if(size({words}) < {GRAM}, array(), transform(sequence(0, size({words}) - {GRAM}),
        i -> xxhash64({", ".join(f"{words}[i + {j}]" for j in range(GRAM))})))""")


def scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", slack: int = 3,
         min_cover: float = 0.75) -> DataFrame:
    """One row per license span: doc_id, text_hash, label, exact, first_word, end_word, cover.

    ``exact`` rows come from ``PHRASES``; the others from ``PASSAGES`` with at
    least ``min_cover`` of the template's word groups found on diagonals no
    more than ``slack`` apart.  ``text_hash`` tells apart documents that share
    an id (or have none); rows equal in both count once.
    """
    spark = docs.sparkSession
    known = [(label, words, exact) for exact, group in ((True, PHRASES), (False, PASSAGES)) for label, words in group]
    templates = spark.createDataFrame([(i, *t) for i, t in enumerate(known)], "template int, label string, words string, exact boolean")
    places = (templates.withColumn("w", F.split("words", " ")).withColumn("n_grams", F.size("w") - (GRAM - 1))
              .select("template", "label", "exact", "n_grams", F.posexplode(_grams("w")).alias("place", "gram")))
    rolled = (docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), _words(text).alias("w"))
              .select("doc_id", "text_hash", F.posexplode(_grams("w")).alias("at", "gram")))
    # The templates are the constants above, so their broadcast has a fixed size.
    votes = (rolled.join(F.broadcast(places), "gram")
             .select("doc_id", "text_hash", "template", "label", "exact", "n_grams", "at", "place",
                     (F.col("at") - F.col("place")).alias("diagonal")).distinct())
    template = ["doc_id", "text_hash", "template", "label", "exact", "n_grams"]
    lines = votes.groupBy(*template, "diagonal").agg(
        F.bit_or(F.expr("shiftleft(1L, place)")).alias("places"), F.min("at").alias("first_word"), (F.max("at") + GRAM).alias("end_word"))
    along = Window.partitionBy("doc_id", "text_hash", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal", 1, -1 << 30).over(along) > slack)
    spans = (lines.withColumn("new", apart.cast("int")).withColumn("span", F.sum("new").over(along))
             .groupBy(*template, "span")
             .agg(F.bit_or("places").alias("places"), F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word")))
    # A template place counts once, however often its words are repeated.
    return (spans.withColumn("cover", F.bit_count("places") / F.col("n_grams"))
            .where(F.col("cover") >= F.when(F.col("exact"), 1.0).otherwise(min_cover))
            .select("doc_id", "text_hash", "label", "exact", "first_word", "end_word", "cover"))


def summarise(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: word count, exact phrase places, labels and best cover.

    Documents without a license have no places, null first and last words,
    empty labels and score 0; null texts count as empty.
    """
    exact = F.when(F.col("exact"), 1)
    found = scan(docs, doc_id, text).groupBy("doc_id", "text_hash").agg(
        F.count(exact).alias("n_base"),
        F.min(F.when(F.col("exact"), F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("exact"), F.col("first_word"))).cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
        F.max("cover").alias("score"))
    every = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                        F.size(_words(text)).cast("long").alias("n_words"))
    same = every.doc_id.eqNullSafe(found.doc_id) & (every.text_hash == found.text_hash)
    return every.join(found, same, "left").select(
        every.doc_id, "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
