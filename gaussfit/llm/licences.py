"""Licence notices in texts, found with a positional index of rare licence words.

Each licence has a template, a passage of its usual notice, with key phrases
that no notice lacks.  The index lists where each template has which word.  In a
file, each template's rarest key word (by document frequency over the corpus) says
where the template would have to begin; the other words' postings are
intersected at that relative position.  A place counts if all key phrases stand
where they should and the words found carry enough of the template's weight.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaussfit.llm import corpus
from gaussfit.workspace import written

#: Phrases that name a licence by themselves.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Label, usual wording, and the words that must all be there.
TEMPLATES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     "hereby granted free charge"),
    ("apache", "you may not use this file except in compliance with the license", "except compliance license"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license",
     "redistribute gnu general public license"),
    ("lgpl", "gnu lesser general public license", "lesser general public license"),
    ("agpl", "gnu affero general public license", "affero general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "redistribution source binary forms"),
    ("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose", "permission copy modify distribute"),
    ("cc-by-nc", "licensed under cc by nc", "cc nc"),
    ("cc-by-sa", "licensed under cc by sa", "cc sa"),
    ("cc", "licensed under a creative commons license", "creative commons license"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered public domain"),
)
#: Words too common to be worth a place in the index.
SKIPPED = frozenset("a and any are as by can for in is it may not of or the this to under use with without you".split())
#: Weight that must be found of a template's words.
SHARE = 0.6
#: A run of letters and digits in a text before lower-casing, with everything beyond ASCII counted as letters.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z turned into a-z; all other characters stay."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def _index() -> list[tuple[str, str, bool, str, int, bool]]:
    """``template, label, phrase, word, place, key`` for every indexed word of phrases and templates."""
    rows = [(p, label, True, w, i, True) for p, label in PHRASES.items() for i, w in enumerate(p.split())]
    for label, text, keys in TEMPLATES:
        rows += [(f"{label}: {text}", label, False, w, i, w in keys.split())
                 for i, w in enumerate(text.split()) if w not in SKIPPED]
    return rows


def licence_words(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, found`` for every row: the places and words (``at``, ``word``) that the index knows."""
    known = sorted({word for _, _, _, word, _, _ in _index()})
    every = F.regexp_extract_all(lower_ascii(F.coalesce("text", F.lit(""))), F.lit(WORD), F.lit(0))
    # positions are needed only where a text has any of the words
    some = F.arrays_overlap("words", F.array(*map(F.lit, known)))
    places = F.filter(F.transform("words", lambda w, i: F.struct(i.cast("long").alias("at"), w.alias("word"))),
                      lambda x: x["word"].isin(known))
    return docs.select("doc_id", every.alias("words")).select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.when(some, places).alias("found"))


def licences(docs: DataFrame, share: float = SHARE) -> DataFrame:
    """Licence notices of every row of ``docs``.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of the phrases that name
    a licence), ``first_word`` and ``last_word`` (the first and last of those
    places, counted in words from 0, null without any), ``base_labels``,
    ``labels`` (those of templates too; both distinct, sorted and joined by commas)
    and ``score``: the largest part of a template's weight that was found, 0
    without a notice.  A null text counts as empty.
    """
    words = written(licence_words(docs).withColumn("row", F.monotonically_increasing_id()), "licence-words")
    total = words.count()
    # at most one row for each word of the index
    seen = {r["word"]: r["n"] for r in words.select(F.explode(F.array_distinct("found.word")).alias("word")).groupBy(
        "word").agg(F.count(F.lit(1)).alias("n")).collect()}
    rarity = {word: math.log((total + 1) / (seen.get(word, 0) + 0.5)) + 0.01 for _, _, _, word, _, _ in _index()}
    by_template: dict[str, list] = {}
    for row in _index():
        by_template.setdefault(row[0], []).append(row)
    postings = []
    for k, rows in enumerate(by_template.values()):
        weight = sum(rarity[r[3]] for r in rows)
        # a notice may lack any other word
        rarest = max((r for r in rows if r[5]), key=lambda r: (rarity[r[3]], -r[4]))[3]
        postings += [(k, r[1], r[2], r[3], r[4], r[5], r[3] == rarest, rarity[r[3]] / weight, sum(x[5] for x in rows))
                     for r in rows]
    index = words.sparkSession.createDataFrame(
        postings, "template int, label string, phrase boolean, word string, place long, key boolean, rarest boolean, "
                  "weight double, keys int")
    rare = sorted({p[3] for p in postings if p[6]})
    hits = words.where(F.exists("found", lambda x: x["word"].isin(rare))).select(
        "row", F.explode("found").alias("f")).select("row", "f.at", "f.word")
    places = hits.join(F.broadcast(index), "word").groupBy(
        "row", "template", "label", "phrase", "keys", (F.col("at") - F.col("place")).alias("start")).agg(
        F.sum("weight").alias("weight"), F.count_if("key").alias("found_keys"), F.max("rarest").alias("rarest")).where(
        (F.col("found_keys") == F.col("keys")) & F.col("rarest") & (F.col("weight") >= share))
    base = F.when(F.col("phrase"), F.col("start"))

    def joined(labels: Column) -> Column:
        return F.concat_ws(",", F.array_sort(F.collect_set(labels)))

    notices = places.groupBy("row").agg(
        F.count(base).alias("n_base"), F.min(base).alias("first_word"), F.max(base).alias("last_word"),
        joined(F.when(F.col("phrase"), F.col("label"))).alias("base_labels"), joined(F.col("label")).alias("labels"),
        F.least(F.max("weight"), F.lit(1.0)).alias("score"))
    return words.select("row", "doc_id", "n_words").join(notices, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def documents_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of all documents."""
    return licences(corpus.read(spark, folder, "documents"))
