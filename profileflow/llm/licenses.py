"""License notices in documents, found by votes of matching word pairs.

Every pair of neighbouring words is joined with the pairs of the notices. A match
votes for its diagonal: its position in the text less that in the notice. A notice
quoted whole has all its votes on one diagonal; an added or lost word moves the rest to
a neighbouring one, so near diagonals are merged. A span counts once enough of the
notice's own words stand in it and its deciding words, such as a license's name,
variant or version, are those of the notice: none missing, none inserted. Phrases must
stand word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profileflow.session import stored
from profileflow.sources.tables import read_table

#: Labels of phrases that must stand exactly.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
#: Labels of notices that may be quoted with small changes: long forms, then short ones.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "licensed under cc by 4 0": "cc-by-4.0",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under the gnu general public license version 2": "gpl-2.0",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl-2.0",
    "apache license version 2 0": "apache-2.0",
    "apache license 2 0": "apache-2.0",
    "apache 2 0 license": "apache-2.0",
    "cc by nc 4 0": "cc-by-nc-4.0",
    "cc by sa 4 0": "cc-by-sa-4.0",
    "cc by 4 0": "cc-by-4.0",
    "gnu general public license version 3": "gpl-3.0",
    "gnu general public license v3": "gpl-3.0",
    "gnu gpl version 3": "gpl-3.0",
    "gnu gpl v3": "gpl-3.0",
    "gnu general public license version 2": "gpl-2.0",
    "gnu general public license v2": "gpl-2.0",
    "gnu gpl version 2": "gpl-2.0",
    "gnu gpl v2": "gpl-2.0",
    "released under the mit license": "mit",
    "mit license": "mit",
    "bsd license": "bsd",
    "bsd 2 clause license": "bsd",
    "bsd 3 clause license": "bsd",
    "mozilla public license version 2 0": "mpl-2.0",
    "mozilla public license v 2 0": "mpl-2.0",
    "mozilla public license 2 0": "mpl-2.0",
}
#: Words that tell one license from another, besides those that begin with a digit.
DECIDING = (
    "apache", "cc", "by", "nc", "sa", "nd", "gnu", "gpl", "general", "lesser", "library", "affero", "v2", "v3",
    "mit", "bsd", "mozilla", "person", "organization", "font", "software", "redistribution", "permitted", "not", "non",
)
#: Share of a notice's word pairs that a span must hold.
ENOUGH = 0.8
#: Diagonals so close belong to one quotation.
SHIFT = 2


def words(text: str = "text") -> Column:
    """Lower-case words: runs of letters, digits and characters outside ASCII are kept together."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _pairs(list_of_words: Column) -> Column:
    return F.zip_with(list_of_words, F.slice(list_of_words, F.lit(2), F.greatest(F.lit(0), F.size(list_of_words) - 1)),
                      lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))


def _decides(word: Column) -> Column:
    return word.isin(*DECIDING) | ((word >= "0") & (word < ":"))


def _deciding_words(docs: DataFrame) -> DataFrame:
    """The deciding words (place, word) of the documents in which a changed notice may stand."""
    # Only long notices may be changed; each keeps its first deciding word.
    notices = [[word for word in text.split() if word in DECIDING] for text in NOTICES
               if text.count(" ") * (1 - ENOUGH) >= 0.999]
    names = "|".join(sorted({deciding[0] for deciding in notices}))
    marks = F.filter(F.transform(words(), lambda word, place: F.when(
        _decides(word), F.struct(place.alias("place"), word.alias("word")))), lambda mark: mark.isNotNull())
    return (docs.where(F.lower("text").rlike(f"(?<![a-z0-9])(?:{names})(?![a-z0-9])"))
            .select("doc_id", marks.alias("marks")))


def _templates(spark: SparkSession) -> DataFrame:
    rows = [(text, label, exact, text.split()) for source, exact in ((PHRASES, True), (NOTICES, False))
            for text, label in source.items()]
    known = spark.createDataFrame(rows, "template string, label string, exact boolean, words array<string>")
    return (known.withColumn("of", F.size("words") - 1)
            .select("template", "label", "exact", "of", F.filter("words", _decides).alias("deciding"),
                    F.posexplode(_pairs(F.col("words"))).alias("at", "pair"))
            .where("pair is not null"))


def notice_spans(docs: DataFrame) -> DataFrame:
    """Spans (doc_id, label, exact, first, last, coverage), positions in words from 0.

    ``coverage`` is the share of the template's word pairs that the span holds: 1 for
    phrases, at least 0.8 for notices, whose deciding words must agree as well.
    """
    templates = F.broadcast(_templates(docs.sparkSession))
    # Inside a lambda the text is split once, not at every mention of its words.
    pairs = F.flatten(F.transform(F.array(words()), _pairs))
    votes = (docs.select("doc_id", F.posexplode(pairs).alias("place", "pair"))
             .join(templates, "pair")
             .groupBy("doc_id", "template", "label", "exact", "of", "deciding", (F.col("place") - F.col("at")).alias("diagonal"))
             .agg(F.collect_set("at").alias("ats"), F.min("place").alias("first"), F.max("place").alias("last")))
    votes = stored(votes, "license-votes")
    phrases = votes.where(F.col("exact") & (F.size("ats") == F.col("of"))).select(
        "doc_id", "label", "exact", "first", (F.col("last") + 1).alias("last"), F.lit(1.0).alias("coverage"))
    along = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    near = (votes.where(~F.col("exact"))
            .withColumn("new", (F.col("diagonal") - F.lag("diagonal", 1).over(along) <= SHIFT).cast("int"))
            .withColumn("quotation", F.sum(1 - F.coalesce("new", F.lit(0))).over(along))
            .groupBy("doc_id", "template", "label", "exact", "of", "deciding", "quotation")
            .agg(F.size(F.array_distinct(F.flatten(F.collect_list("ats")))).alias("votes"),
                 F.max(F.size("ats")).alias("straight"), F.min("first").alias("first"), F.max("last").alias("last"),
                 # Where the notice would begin and end, should its outer words differ.
                 F.min_by("diagonal", "first").alias("begin"),
                 (F.max_by("diagonal", "last") + F.col("of")).alias("end"))
            .withColumn("coverage", F.col("votes") / F.col("of")).where(F.col("coverage") >= ENOUGH)
            .withColumn("last", F.col("last") + 1))
    stand = F.transform(F.filter("marks", lambda mark: mark["place"].between(F.col("begin"), F.col("end"))),
                        lambda mark: mark["word"])
    near = (near.join(_deciding_words(docs), "doc_id", "left")
            .where((F.col("straight") == F.col("of")) | (stand == F.col("deciding"))))
    # Notices that begin alike match the same place; the best covered one names it.
    best = near.groupBy("doc_id", "first").agg(F.max(F.struct(
        "coverage", "of", "label", "exact", "last")).alias("best")).select("doc_id", "first", "best.*")
    return phrases.unionByName(best.drop("of"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` with what its text says about its license.

    doc_id, n_words, n_base (places of a phrase), first_word and last_word (their first
    and last start), base_labels (of phrases), labels (of phrases and notices), score
    (the best coverage, 0 without a span). Rows that repeat a doc_id, or have none, are
    judged by their own text.
    """
    # Fields of a struct are compared with NULL equal to NULL.
    docs = docs.select(F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("doc_id"), "text")
    found = notice_spans(docs).groupBy("doc_id").agg(
        F.count(F.when(F.col("exact"), 1)).alias("n_base"),
        F.min(F.when(F.col("exact"), F.col("first"))).alias("first_word"),
        F.max(F.when(F.col("exact"), F.col("first"))).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("coverage").alias("score"))
    counted = docs.select("doc_id", F.size(words()).cast("long").alias("n_words"))
    return counted.join(found, "doc_id", "left").select(
        "doc_id.doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long").alias("first_word"), F.col("last_word").cast("long").alias("last_word"),
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return scan_licenses(read_table(spark, base_dir, "documents"))
