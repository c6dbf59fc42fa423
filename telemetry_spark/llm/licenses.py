"""Licence notices and licence texts inside documents, found with a positional index of rare words."""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are runs of digits, letters and everything beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Rare words by which a licence text is indexed; half of them must stand in place.
INDEXED_WORDS = 6
# Words by which a key phrase may have moved against the rest of its text.
SLACK = 3


@dataclass(frozen=True)
class Template:
    """A licence text in lower-case words, and the phrases without which it is another licence.

    A text without phrases is a notice that must occur word for word.
    """
    label: str
    text: str
    phrases: tuple[str, ...] = ()


# Short notices by which documents name their licence.
NOTICES = (
    Template("gpl", "gnu general public license"),
    Template("apache", "apache license"),
    Template("cc-by", "cc by"),
    Template("mit", "mit license"),
)
# Opening sentences of common licences, and notices that are narrower than the ones above.
TEXTS = (
    Template("apache", "you may not use this file except in compliance with the license you may obtain a copy of the "
                       "license at http www apache org licenses license 2 0", ("in compliance with the license",)),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
                    "provided that the following conditions are met", ("source and binary forms",)),
    Template("cc-by", "this work is licensed under a creative commons attribution 4 0 international license",
             ("creative commons attribution 4",)),
    Template("cc-by-nc", "cc by nc"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
                    "general public license as published by the free software foundation", ("gnu general public license",)),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee "
                    "is hereby granted", ("with or without fee",)),
    Template("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu "
                     "lesser general public license as published by the free software foundation",
             ("gnu lesser general public license",)),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                    "associated documentation files the software to deal in the software without restriction",
             ("permission is hereby granted free of charge",)),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0",
             ("mozilla public license",)),
    Template("unlicense", "this is free and unencumbered software released into the public domain", ("unencumbered software",)),
)


def words_of(text: Column) -> Column:
    """The words of ``text`` with A-Z lower-cased; a null text has none."""
    text = F.coalesce(text, F.lit(""))
    # For plain ASCII the fast general function does the same.
    lowered = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def rarities(words: DataFrame, templates: Sequence[Template]) -> dict[str, float]:
    """Inverse document frequency, over all rows of ``words``, of every word of the templates."""
    known = sorted({w for t in templates for w in t.text.split()})
    found = words.select(F.explode(F.array_intersect(F.array(*map(F.lit, known)), F.col("words"))).alias("word"))
    counts = dict(found.groupBy("word").count().collect())  # at most one row for each word of the templates
    most = max(counts.values(), default=0)
    return {w: 1 + math.log((most + 1) / (counts.get(w, 0) + 1)) for w in known}


def index_entries(template: Template, rarity: dict[str, float]) -> list[tuple[str, int]]:
    """The template's rarest words, each with its first position there."""
    words = template.text.split()
    rarest = sorted(set(words), key=lambda w: (-rarity[w], w))
    return [(w, words.index(w)) for w in rarest[:INDEXED_WORDS if template.phrases else 1]]


def _stands(phrase: str, at: Column, slack: int) -> Column:
    """Whether ``phrase`` stands ``slack`` or fewer words from ``at``."""
    words, first = phrase.split(), F.greatest(at - slack, F.lit(0))
    near = F.array_join(F.slice("words", first + 1, F.lit(len(words) + 2 * slack)), " ")
    return F.concat(F.lit(" "), near, F.lit(" ")).contains(f" {phrase} ")


def _places(template: Template, rarity: dict[str, float]) -> Column:
    """Where ``template`` begins in ``words``, by the positions of its rare words in ``hits``."""
    entries = index_entries(template, rarity)
    whole = sum(rarity[w] for w, _ in entries)

    def begin(hit: Column) -> Column:
        position = F.lit(None).cast("int")
        for word, offset in entries:
            position = F.when(hit["word"] == word, F.lit(offset)).otherwise(position)
        return hit["at"] - position

    def agreeing(start: Column, weigh) -> Column:
        return sum((F.when(F.get("words", start + at) == w, F.lit(weigh(w))).otherwise(F.lit(weigh(w) * 0))
                    for w, at in entries), F.lit(weigh("") * 0))

    def verified(start: Column) -> Column:
        if not template.phrases:
            return (start >= 0) & _stands(template.text, start, 0)
        right = agreeing(start, lambda w: 1) * 2 >= len(entries)
        for phrase in template.phrases:
            before = len(re.split(rf"(?:^| ){phrase}(?: |$)", template.text)[0].split())
            right = right & _stands(phrase, start + before, SLACK)
        return right

    own = F.filter("hits", lambda hit: hit["word"].isin([w for w, _ in entries]))
    return F.transform(F.filter(F.array_distinct(F.transform(own, begin)), verified), lambda start: F.struct(
        F.lit(template.label).alias("label"), F.lit(template.text).alias("text"), start.alias("start"),
        (agreeing(start, lambda w: rarity.get(w, 0.0)) / F.lit(whole)).alias("share")))


def find_licenses(docs: DataFrame, templates: Sequence[Template] = NOTICES + TEXTS) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of (label, text, start, share), to every row.

    Each template is indexed by its rarest words, as counted over all rows,
    with their positions.  Where such a word occurs in a document, its
    position tells where the template would begin; there, half of the
    template's indexed words must stand in place, and so must its key phrases.
    A template without key phrases must occur word for word, and every place
    is found.  ``start`` counts words from 0 (below 0 if the text begins
    midway), ``share`` is the part of the indexed words, by weight, that is in place.

    A null or blank text has no words and an empty array.  Repeated rows are
    returned as often as they occur.  The columns ``words`` and ``hits`` are
    used inside only; columns of ``docs`` named like these or like the added
    ones are replaced.
    """
    kept = [c for c in docs.columns if c not in ("words", "hits", "n_words", "licenses")]
    rarity = rarities(docs.select(words_of(F.col("text")).alias("words")), templates)
    indexed = sorted({w for t in templates for w, _ in index_entries(t, rarity)})
    hits = F.array_compact(F.transform("words", lambda word, at: F.when(
        word.isin(indexed), F.struct(word.alias("word"), at.alias("at")))))
    found = F.concat(*(_places(t, rarity) for t in templates))
    worded = docs.select(*kept, words_of(F.col("text")).alias("words")).select("*", hits.alias("hits"))
    return worded.select(*kept, F.size("words").cast("long").alias("n_words"),
                         found.alias("licenses"))


def license_report(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score) for every row of ``docs``.

    ``n_base`` counts the places of short notices, ``first_word`` and
    ``last_word`` are the least and greatest of their starts (null without any).
    ``labels`` adds the licences known by their texts; both lists are distinct,
    sorted and comma-joined.  ``score`` is the greatest share, 0 without a licence.
    """
    notices = [t.text for t in NOTICES]
    found = find_licenses(docs.select("doc_id", "text")).withColumn(
        "base", F.filter("licenses", lambda x: x["text"].isin(notices)))

    def joined(places: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(places)["label"])), ",")

    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(F.col("base")["start"]).cast("long").alias("first_word"),
        F.array_max(F.col("base")["start"]).cast("long").alias("last_word"), joined("base").alias("base_labels"),
        joined("licenses").alias("labels"), F.coalesce(F.array_max(F.col("licenses")["share"]), F.lit(0.0)).alias("score"))
