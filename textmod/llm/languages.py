"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A trigram's vector binds those
of its letters, each rotated by its place (element-wise product), and a text's
vector bundles all its trigrams (sum).  A language's prototype bundles the unit
vectors of its labelled texts.  A text is given the language whose prototype
has the largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textmod.llm.stages import documents

DIMENSIONS = 512
LETTER_VECTORS = 4096
UNDETERMINED = "und"
#: Expected number of labelled texts that a language's prototype is fitted on, at most.
TEXTS_PER_LANGUAGE = 2_000
_SCALE = 1_000_000


@cache
def _letter_tables() -> tuple[np.ndarray, list[np.ndarray]]:
    """Letter number by code point (0: not a letter), and the letter vectors rotated by 2, 1 and 0 places."""
    is_letter = np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)
    number = np.where(is_letter, np.arange(0x110000) % (LETTER_VECTORS - 1) + 1, 0).astype(np.int64)
    signs = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (LETTER_VECTORS, DIMENSIONS))
    return number, [np.ascontiguousarray(np.roll(signs, shift, axis=1)) for shift in (2, 1, 0)]


def text_vector(text: str | None) -> np.ndarray | None:
    """The unit vector that bundles a text's trigrams; None for a text without letters.

    Letters are lower-cased, and any run of other characters counts as one gap.
    """
    number, (first, second, third) = _letter_tables()
    letters = number[np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    letters = letters[(letters > 0) | np.append(letters[1:] > 0, True)]
    if len(letters) < 3:
        return None
    grams = (letters[:-2] * LETTER_VECTORS + letters[1:-1]) * LETTER_VECTORS + letters[2:]
    grams, counts = np.unique(grams, return_counts=True)
    total = np.zeros(DIMENSIONS, dtype=np.float32)
    for i in range(0, len(grams), 4096):
        g = grams[i:i + 4096]
        bound = first[g // LETTER_VECTORS**2] * second[g // LETTER_VECTORS % LETTER_VECTORS] * third[g % LETTER_VECTORS]
        total += counts[i:i + 4096].astype(np.float32) @ bound.astype(np.float32)
    return total / max(float(np.linalg.norm(total)), 1e-9)


@dataclass(frozen=True)
class Profiles:
    """One unit prototype per language, in the order of ``names``."""

    names: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        vector = text_vector(text)
        if vector is None or not self.names:
            return UNDETERMINED, 0.0
        cosines = self.prototypes @ vector
        best = int(np.argmax(cosines))
        return self.names[best], min(1.0, max(0.0, float(cosines[best])))


def _bundled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch["text"], batch["lang"], strict=True):
            if (vector := text_vector(text.as_py())) is not None:
                whole = np.rint(vector * _SCALE).astype(np.int64)
                sums[lang.as_py()] = sums.get(lang.as_py(), 0) + whole
    for lang, total in sums.items():
        yield pa.RecordBatch.from_pydict({"lang": pa.array([lang]), "total": pa.array([total], pa.list_(pa.int64()))})


def fit_profiles(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> Profiles:
    """Fit prototypes on rows (doc_id, text, lang); rows without text or language are ignored.

    A language with more than ``per_language`` texts is represented by a
    reproducible sample of about that many.  What reaches the driver is one
    count and one vector per language.
    """
    labelled = labelled.select("doc_id", "text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    counts = labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()
    chosen = F.lit(False)
    for r in counts:
        rate = min(1.0, per_language / r["n"])
        within = F.pmod(F.xxhash64(F.lit("fit"), F.col("doc_id")), F.lit(_SCALE)) < int(rate * _SCALE)
        chosen = F.when(F.col("lang") == r["lang"], within).otherwise(chosen)
    partial = labelled.where(chosen).mapInArrow(_bundled, "lang string, total array<bigint>")
    totals = (partial.select("lang", F.posexplode("total").alias("at", "part"))
              .groupBy("lang", "at").agg(F.sum("part").alias("part")).collect())
    names = tuple(sorted({r["lang"] for r in totals}))
    prototypes = np.zeros((len(names), DIMENSIONS), dtype=np.float32)
    for r in totals:
        prototypes[names.index(r["lang"]), r["at"]] = r["part"] / _SCALE
    return Profiles(names, prototypes / np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-9))


def with_language(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the cosine, 0 to 1), from ``text`` alone."""
    @F.pandas_udf("lang_pred string, score double")
    def predict(texts):
        import pandas as pd

        return pd.DataFrame([profiles.predict(t) for t in texts], columns=["lang_pred", "score"])

    predicted = docs.withColumn("_found", predict(F.col("text")))
    return predicted.withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found")


def is_held_out(doc_id: Column) -> Column:
    """A quarter of the documents, which fitting never sees."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document with profiles fitted on those not held out."""
    docs = documents(spark, tables_dir)
    profiles = fit_profiles(docs.where(~is_held_out(F.col("doc_id"))))
    narrow = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "text")
    return with_language(narrow, profiles).select("doc_id", "held_out", "lang_pred", "score")
