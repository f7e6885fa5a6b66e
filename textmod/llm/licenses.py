"""Licence scan with a positional index of rare words.

Every licence template is a short notice with one mandatory key phrase.  The
document frequency of all template words is counted over the whole corpus, and
each template is indexed under the rarest word of its key phrase.  Scanning a
file then means finding those few rare words, lining the template up at each
of them by relative position, and verifying the key phrase word by word; the
share of the notice's IDF weight that agrees at that position is the score.

Words are runs of ASCII letters, digits and non-ASCII characters, compared
without regard to the case of A-Z.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textmod.llm.stages import documents

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A licence notice; its key phrase must occur word by word, the rest of the notice only adds to the score."""

    label: str
    notice: str
    phrase: str
    base: bool = False

    @property
    def words(self) -> list[str]:
        return self.notice.split()

    @property
    def phrase_at(self) -> range:
        words, key = self.words, self.phrase.split()
        at = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
        return range(at, at + len(key))


TEMPLATES = (
    Template("cc-by", "licensed under cc by", "cc by", base=True),
    Template("gpl", "licensed under the gnu general public license", "general public license", base=True),
    Template("reserved", "all rights reserved", "all rights reserved", base=True),
    Template("agpl", "gnu affero general public license", "affero general public license"),
    Template("lgpl", "gnu lesser general public license", "lesser general public license"),
    Template("apache", "licensed under the apache license version 2 0", "apache license"),
    Template("mit", "released under the mit license", "mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
             "hereby granted free of charge"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             "source and binary forms"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose",
             "use copy modify and or distribute"),
    Template("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    Template("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    Template("cc0", "creative commons cc0 1 0 universal", "cc0 1 0"),
    Template("unlicense", "free and unencumbered software released into the public domain", "free and unencumbered software"),
)


def scan_words(text: Column) -> Column:
    """The words of a text, A-Z lower-cased; a null text has none."""
    # U+212A and U+0130 would lower-case to ASCII letters; they are not A-Z.
    kept = F.replace(F.replace(text, F.lit("K"), F.lit("")), F.lit("İ"), F.lit(""))
    return F.coalesce(F.regexp_extract_all(F.lower(kept), F.lit(f"({WORD})")), F.array().cast("array<string>"))


def template_idf(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> dict[str, float]:
    """Inverse document frequency of every template word over the whole corpus (one row per template word)."""
    vocabulary = sorted({w for t in templates for w in t.words})
    present = F.array_intersect(F.array(*map(F.lit, vocabulary)), scan_words(F.col("text")))
    counts = {r["word"]: r["n"] for r in
              docs.select(F.explode(present).alias("word")).groupBy("word").agg(F.count("*").alias("n")).collect()}
    rows = docs.count()
    return {w: math.log((rows + 1) / (counts.get(w, 0) + 1)) + 1 for w in vocabulary}


def _places(t: Template, idf: dict[str, float], words: Column, hits: Column) -> Column:
    """Where ``t`` lies in the file: (label, base, start of the key phrase, score) for each place."""
    notice, key = t.words, t.phrase_at
    anchor = max(key, key=lambda i: (idf[notice[i]], -i))
    total = sum(idf[w] for w in notice)

    def agrees(at: Column, i: int) -> Column:
        return F.get(words, at + F.lit(i - anchor)).eqNullSafe(F.lit(notice[i]))

    def place(at: Column) -> Column:
        weight = reduce(lambda a, b: a + b, [F.when(agrees(at, i), F.lit(idf[w])).otherwise(0.0) for i, w in enumerate(notice)])
        return F.struct(F.lit(t.label).alias("label"), F.lit(t.base).alias("base"),
                        (at - F.lit(anchor - key.start)).cast("long").alias("start"),
                        F.least(weight / F.lit(total), F.lit(1.0)).alias("score"))

    verified = F.filter(hits, lambda at: reduce(lambda a, b: a & b, [agrees(at, i) for i in (anchor, *key)]))
    return F.transform(verified, place)


def scan(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Add ``n_words`` and ``places``, an array of (label, base, start, score), to every row."""
    idf = template_idf(docs, templates)
    rare = sorted({max((t.words[i] for i in t.phrase_at), key=lambda w: idf[w]) for t in templates})
    worded = docs.withColumn("_words", scan_words(F.col("text"))).withColumn("n_words", F.size("_words").cast("long"))
    positions = F.when(F.col("n_words") > 0, F.sequence(F.lit(0), F.size("_words") - 1))
    found = worded.withColumn("_hits", F.coalesce(
        F.filter(positions, lambda i: F.get(F.col("_words"), i).isin(rare)), F.array().cast("array<int>")))
    every = F.concat(*[_places(t, idf, F.col("_words"), F.col("_hits")) for t in templates])
    none = F.array().cast("array<struct<label:string,base:boolean,start:bigint,score:double>>")
    return found.withColumn("places", F.when(F.size("_hits") > 0, every).otherwise(none)).drop("_words", "_hits")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of every document.

    ``n_base``, ``first_word`` and ``last_word`` describe the places of the
    three base phrases; ``labels`` adds what the other templates find; ``score``
    is that of the best place, 0 where there is none.
    """
    def names(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(places["label"])), ",")

    found = scan(documents(spark, tables_dir).select("doc_id", "text"))
    base = found.withColumn("_base", F.filter("places", lambda p: p["base"]))
    return base.select(
        "doc_id", "n_words", F.size("_base").cast("long").alias("n_base"),
        F.array_min(F.col("_base")["start"]).alias("first_word"), F.array_max(F.col("_base")["start"]).alias("last_word"),
        names(F.col("_base")).alias("base_labels"), names(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.col("places")["score"]), F.lit(0.0)).alias("score"))
