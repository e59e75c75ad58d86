"""Finding licence statements in documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxflow.llm.common import ascii_lower, documents, given, saved

#: Words are stretches of letters, digits and characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words in a k-gram.
GRAM = 2
#: Stands after a text's last k-gram; its place is the number of words.
END = 0
#: Phrases that count wherever their words stand one after another.
PHRASES = [
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
]
#: Statements that may be worded a little differently.
STATEMENTS = [
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc-by-nc", "licensed under cc by nc"),
    ("cc-by-sa", "licensed under cc by sa"),
    ("gpl-3.0", "licensed under the gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    # Short statements, of which every word counts.
    ("apache-2.0", "licensed under the apache license 2 0"),
    ("apache-2.0", "licensed under apache 2 0"),
    ("bsd", "licensed under the bsd license"),
    ("mit", "licensed under the mit license"),
    ("mit", "licensed under mit license"),
    ("mit", "released under mit license"),
    # Tags such as "SPDX-License-Identifier: MIT".
    ("apache-2.0", "spdx license identifier apache 2 0"),
    ("bsd", "spdx license identifier bsd"),
    ("gpl-2.0", "spdx license identifier gpl 2 0"),
    ("gpl-3.0", "spdx license identifier gpl 3 0"),
    ("mit", "spdx license identifier mit"),
    ("mpl-2.0", "spdx license identifier mpl 2 0"),
]
#: Part of a statement's k-grams that a span must have, in order.
SHARED = 0.8
#: Words that may be added or missing between neighbouring diagonals of one span.
DRIFT = 2


def _grams(words: Column) -> Column:
    """A hash of every GRAM words that follow each other."""

    def hashes(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - GRAM + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, GRAM)))

    return given(words, hashes)


def templates(spark: SparkSession, phrases: list[tuple[str, str]], statements: list[tuple[str, str]]) -> DataFrame:
    """The k-grams of all templates with their places: a few hundred rows, whatever the corpus."""
    rows = [
        F.struct(
            F.lit(number).alias("template"),
            F.lit(label).alias("label"),
            F.lit(number < len(phrases)).alias("exact"),
            F.lit(len(text.split()) - GRAM + 1).alias("n_grams"),
            F.array(*map(F.lit, text.split())).alias("words"),
        )
        for number, (label, text) in enumerate(phrases + statements)
    ]
    listed = spark.range(1).select(F.inline(F.array(*rows)))
    return listed.select("template", "label", "exact", "n_grams", F.posexplode(_grams(F.col("words"))).alias("place", "gram"))


def _placed_grams(words: Column) -> Column:
    """The k-grams of a text with their places, and its END."""

    def placed(words: Column) -> Column:
        grams = F.transform(_grams(words), lambda gram, at: F.struct(at.alias("at"), gram.alias("gram")))
        return F.concat(grams, F.array(F.struct(F.size(words).alias("at"), F.lit(END).cast("long").alias("gram"))))

    return given(words, placed)


def _key(text: Column) -> Column:
    """Stands for a text: rows with equal texts have equal results."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def gram_votes(texts: DataFrame, known: DataFrame) -> DataFrame:
    """How often the k-grams of ``texts`` (``key``, ``text``) agree with a template's on where it lies.

    Every k-gram of every text is joined to the templates' k-grams. A hit votes
    for its diagonal, the place in the text less the place in the template.
    Each text also has one row without a template, whose diagonal is its number
    of words, so texts are cut into words once.
    """
    end = known.sparkSession.range(1).select(
        F.lit(-1).alias("template"), F.lit("").alias("label"), F.lit(True).alias("exact"), F.lit(0).alias("n_grams"), F.lit(0).alias("place"), F.lit(END).cast("long").alias("gram")
    )
    hits = (
        texts.select("key", F.inline(_placed_grams(F.regexp_extract_all(ascii_lower("text"), F.lit(WORD), F.lit(0)))))
        .join(F.broadcast(known.unionByName(end)), "gram")
        .select("key", "template", "label", "exact", "n_grams", "place", (F.col("at") - F.col("place")).alias("diagonal"))
        # Copies of a text vote once.
        .distinct()
    )
    votes = hits.groupBy("key", "template", "label", "exact", "n_grams", "diagonal").agg(
        F.count("*").alias("votes"), F.min("place").alias("low"), F.max("place").alias("high")
    )
    return saved(votes, "licence-votes")


def license_spans(votes: DataFrame) -> DataFrame:
    """Spans that match a template by the votes of their k-grams: label, exact, first and last word, coverage.

    Votes on one diagonal that are neither missing nor out of place make an
    exact occurrence. For statements, diagonals at most DRIFT words apart are
    merged, and the span is verified: its hits must cover enough of the
    template, and it may not be much longer than that.
    """
    whole = votes.where("votes = n_grams").select(
        "key",
        "label",
        "exact",
        F.col("diagonal").alias("first"),
        (F.col("diagonal") + F.col("n_grams") + GRAM - 2).alias("last"),
        F.lit(1.0).alias("coverage"),
    )
    # A span keeps the diagonal with most votes and adds what its neighbours saw beyond it.
    partial = votes.where("NOT exact AND votes < n_grams").alias("a")
    near = votes.where("NOT exact").alias("b")
    merged = (
        partial.join(
            near,
            (F.col("a.key") == F.col("b.key"))
            & (F.col("a.template") == F.col("b.template"))
            & (F.abs(F.col("a.diagonal") - F.col("b.diagonal")) <= DRIFT)
            & (
                (F.col("a.diagonal") == F.col("b.diagonal"))
                | (F.col("b.low") > F.col("a.high"))
                | (F.col("b.high") < F.col("a.low"))
            ),
        )
        .groupBy("a.key", "a.label", "a.template", "a.diagonal", "a.n_grams")
        .agg(
            F.sum("b.votes").alias("votes"),
            F.min(F.col("b.diagonal") + F.col("b.low")).alias("first"),
            (F.max(F.col("b.diagonal") + F.col("b.high")) + GRAM - 1).alias("last"),
        )
        .withColumn("coverage", F.least(F.lit(1.0), F.col("votes") / F.col("n_grams")))
        .where((F.col("coverage") >= SHARED) & (F.col("last") - F.col("first") + 2 - GRAM <= F.col("n_grams") + DRIFT))
        .select("key", "label", F.lit(False).alias("exact"), "first", "last", "coverage")
    )
    return whole.union(merged)


def scan_licenses(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    phrases: list[tuple[str, str]] = PHRASES,
    statements: list[tuple[str, str]] = STATEMENTS,
) -> DataFrame:
    """One row per document: its words, the licence phrases in it, and all licence labels.

    Columns: ``doc_id``, ``n_words``, ``phrases`` (how many occurrences of
    ``phrases``), ``first_word`` and ``last_word`` (the least and greatest word
    at which one starts; null without any), ``phrase_labels`` and ``labels``
    (sorted arrays; the latter with the statements' labels too) and ``score``
    (the best coverage of a template, 0 without a match). A null text is empty;
    repeated rows are returned as often as they occur. Templates have at least
    GRAM words.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    keyed = rows.withColumn("key", _key(F.col("text")))
    votes = gram_votes(keyed.select("key", "text"), templates(docs.sparkSession, phrases, statements))
    lengths = votes.where("template < 0").select("key", F.col("diagonal").alias("n_words"))
    found = (
        license_spans(votes.where("template >= 0"))
        .unionByName(lengths, allowMissingColumns=True)
        .groupBy("key")
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            F.count_if("exact").alias("phrases"),
            F.min(F.when(F.col("exact"), F.col("first"))).alias("first_word"),
            F.max(F.when(F.col("exact"), F.col("first"))).alias("last_word"),
            F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("label")))).alias("phrase_labels"),
            F.sort_array(F.collect_set("label")).alias("labels"),
            F.max("coverage").alias("score"),
        )
    )
    none = F.expr("CAST(array() AS array<string>)")
    return (
        keyed.select("doc_id", "key")
        .join(found, "key", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("phrases", F.lit(0)).cast("long").alias("phrases"),
            F.col("first_word").cast("long"),
            F.col("last_word").cast("long"),
            F.coalesce("phrase_labels", none).alias("phrase_labels"),
            F.coalesce("labels", none).alias("labels"),
            F.coalesce("score", F.lit(0.0)).alias("score"),
        )
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence phrases and labels of every document."""
    return scan_licenses(documents(spark, tables_dir)).select(
        "doc_id",
        "n_words",
        F.col("phrases").alias("n_base"),
        "first_word",
        "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )
