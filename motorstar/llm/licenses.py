"""License notices in texts, found by phrase and by an exact set-similarity join.

A notice matches where a block of text holds at least four fifths of the distinct
words of a template. The words of all templates are ordered by how many
documents hold them. Any match must contain one of a template's few rarest words
(the prefix filter), so only the surroundings of these words are compared, if they
are long enough (the length filter) and if the words that are not rarer than the one
found could still suffice (the positional filter).
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorstar.llm.common import table, text_or_empty

#: Phrases that name a license by themselves.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Usual notices by label.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
]
CONTAINMENT = 0.8
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def license_words(text: Column) -> Column:
    """Lower-case runs of ASCII letters, digits and all characters beyond ASCII."""
    return F.array_remove(F.split(F.lower(text), SEPARATORS), "")


def _strings(values) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def template_index(texts: DataFrame, notices: list[tuple[str, str]] = NOTICES,
                   containment: float = CONTAINMENT) -> list[tuple]:
    """The rarest words of each template as (word, label, template words, needed words, rank, reach).

    ``texts`` has the column ``words``. Only the templates' own words are
    counted, so what comes to the driver is bounded by the templates.
    """
    templates = [(label, [w for w in re.split(SEPARATORS, notice.lower()) if w]) for label, notice in notices]
    vocabulary = sorted({w for _, found in templates for w in found})
    counted = (texts.select(F.explode(F.array_intersect("words", _strings(vocabulary))).alias("word"))
               .groupBy("word").count().collect())
    frequency = {r.word: r["count"] for r in counted}
    index = []
    for label, found in templates:
        ordered = sorted(set(found), key=lambda w: (frequency.get(w, 0), w))
        needed = math.ceil(containment * len(ordered) - 1e-9)
        index += [(w, label, ordered, needed, rank, len(found))
                  for rank, w in enumerate(ordered[:len(ordered) - needed + 1])]
    return index


def notice_matches(texts: DataFrame, index: list[tuple]) -> DataFrame:
    """For each ``key`` of ``texts`` with a match: its ``labels`` and best ``containment``."""
    spark = texts.sparkSession
    rare = _strings(sorted({row[0] for row in index}))
    reach = max(row[5] for row in index)
    templates = spark.createDataFrame(
        index, "word string, label string, template array<string>, needed int, rank int, reach int")
    places = F.filter(F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
                      lambda p: F.array_contains(rare, p.word))
    blocks = (texts.where(F.arrays_overlap("words", rare))
              .select("key", "words", F.explode(places).alias("place"))
              .select("key", "place.word", F.least("place.at", F.lit(reach)).alias("before"),
                      F.slice("words", F.greatest(F.col("place.at") - reach, F.lit(0)) + 1, F.lit(2 * reach + 1))
                      .alias("near")))
    block = F.slice("near", F.greatest(F.col("before") - F.col("reach"), F.lit(0)) + 1, 2 * F.col("reach") + 1)
    return (blocks.join(templates, "word")
            .withColumn("block", block)
            .where((F.size("block") >= F.col("needed")) & (F.size("template") - F.col("rank") >= F.col("needed")))
            .withColumn("common", F.size(F.array_intersect("template", "block")))
            .where("common >= needed")
            .groupBy("key").agg(F.collect_set("label").alias("labels"),
                                F.max(F.col("common") / F.size("template")).alias("containment")))


def phrase_places(found: Column, phrases: dict[str, str] = PHRASES) -> list[Column]:
    """Per phrase, a struct of ``n`` places and the word numbers of the ``first`` and ``last``."""
    # Two blanks between words, so that neighbouring phrases do not share one.
    spaced = F.concat(F.lit(" "), F.array_join(found, "  "), F.lit(" "))
    columns = []
    for phrase in phrases:
        parts = phrase.split()
        target = f" {'  '.join(parts)} "
        count = (F.char_length(spaced) - F.char_length(F.replace(spaced, F.lit(target), F.lit("")))) / len(target)
        before = F.regexp_count(F.substring_index(spaced, target, 1), F.lit("[^ ]+"))
        after = F.regexp_count(F.substring_index(spaced, target, -1), F.lit("[^ ]+"))
        place = F.struct(count.cast("long").alias("n"), before.cast("long").alias("first"),
                         (F.size(found) - after - len(parts)).cast("long").alias("last"))
        columns.append(F.when(F.array_contains(found, parts[-1]) & F.contains(spaced, F.lit(target)), place))
    return columns


def licensed(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``n_base``, ``first_word``, ``last_word``, ``base_labels``, ``labels`` and ``score``.

    The ``base`` columns and word numbers come from the phrases alone. ``score`` is
    the largest share of a template's words that a block holds, 1 with a phrase and
    0 without any match. A null text counts as empty. The text itself is dropped.
    """
    content = text_or_empty(text)
    texts = docs.select(F.md5(content.cast("binary")).alias("key"), license_words(content).alias("words"))
    matches = notice_matches(texts, template_index(texts))
    names = [f"_phrase{i}" for i in range(len(PHRASES))]
    places = [F.col(n) for n in names]
    base = F.array_compact(F.array(*[F.when(p.isNotNull(), F.lit(label))
                                     for p, label in zip(places, PHRASES.values(), strict=True)]))
    measured = (docs.withColumns({"_key": F.md5(content.cast("binary")), "_words": license_words(content)}).drop(text)
                .withColumns(dict(zip(names, phrase_places(F.col("_words")), strict=True)))
                .withColumns({
                    "n_words": F.size("_words").cast("long"),
                    "n_base": sum((F.coalesce(p.n, F.lit(0)) for p in places), F.lit(0)).cast("long"),
                    "first_word": F.least(*[p.first for p in places]),
                    "last_word": F.greatest(*[p.last for p in places]),
                    "_base": F.array_sort(F.array_distinct(base))})
                .drop("_words", *names))
    found = matches.select(F.col("key").alias("_match"), F.col("labels").alias("_labels"),
                           F.col("containment").alias("_containment"))
    return (measured.join(found, F.col("_key") == F.col("_match"), "left")
            .withColumns({
                "base_labels": F.array_join("_base", ","),
                "labels": F.array_join(F.array_sort(F.array_union(
                    "_base", F.coalesce("_labels", F.array().cast("array<string>")))), ","),
                "score": F.when(F.col("n_base") > 0, F.lit(1.0)).otherwise(F.coalesce("_containment", F.lit(0.0)))})
            .drop("_key", "_match", "_labels", "_containment", "_base"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document."""
    return licensed(table(spark, folder, "documents").select("doc_id", "text"))
