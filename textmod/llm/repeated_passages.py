"""Removing passages of 50 or more words that an earlier document already has.

A first pass estimates which windows of 50 words may repeat.  Counting every
window would move more data than the corpus, so each window is represented by
its anchor, the smallest hash among its runs of eight words: equal windows have
equal anchors, and neighbouring windows mostly share theirs.  Anchors
are hashed to 40 bits and the documents with each hash are counted, so a count
can only be too high and no repeated window is lost.  A second pass groups exactly those windows whose anchor was counted twice.

Documents with equal words are settled beforehand: every word of a later copy
of 50 words or more is repeated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmod.llm.stages import documents, stored
from textmod.llm.words import Words, chunks, hash_words, mixed, utf8

WINDOW = 50
ANCHOR_WORDS = 8
COUNTER_BITS = 40
_NOTHING = hashlib.sha256(b"").hexdigest()
_SPAN = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))


def window_anchors(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Start and hashed anchor of every window."""
    at, hashes = words.windows(ANCHOR_WORDS)
    lowest = np.full(len(words.hashes) + WINDOW, np.iinfo(np.uint64).max, dtype=np.uint64)
    lowest[at] = hashes
    runs, width = WINDOW - ANCHOR_WORDS + 1, 1
    while 2 * width <= runs:
        lowest[:-width] = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    starts, _ = words.windows(WINDOW)
    anchors = np.minimum(lowest[starts], lowest[starts + runs - width])
    return starts, (mixed(anchors, 5) >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _hashed(batch: pa.RecordBatch) -> Iterator[tuple[int, list[bytes], Words]]:
    texts = utf8(batch["text"])
    for a, b in chunks(texts):
        yield a, texts[a:b], hash_words(texts[a:b])


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts, words in _hashed(batch):
            starts, counters = window_anchors(words)
            cuts = np.searchsorted(starts, words.bounds)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(first, len(texts)), pa.array(np.diff(words.bounds)),
                 pa.array([hashlib.sha256(b" ".join(t.split())).hexdigest() for t in texts]),
                 pa.array([np.unique(counters[a:b]) for a, b in zip(cuts, cuts[1:])], pa.list_(pa.int64()))],
                ["doc_id", "n_words", "words_sha256", "counters"])


def _likely_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        repeated = batch["counters"]
        for first, texts, words in _hashed(batch):
            starts, counters = window_anchors(words)
            hashes = words.windows(WINDOW)[1]
            cuts = np.searchsorted(starts, words.bounds)
            for i in range(len(texts)):
                own = slice(cuts[i], cuts[i + 1])
                kept = np.isin(counters[own], repeated[first + i].values.to_numpy())
                key = hashes[own][kept]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(key), batch["doc_id"][first + i].as_py())),
                     pa.array((starts[own][kept] - words.bounds[i]).astype(np.int32)), pa.array(key.view(np.int64)),
                     pa.array((mixed(words.hashes[starts[own][kept]] ^ key, 6) >> np.uint64(32)).astype(np.uint32).view(np.int32))],
                    ["doc_id", "at", "window", "check"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        whole, shas, counts, spans = [], [], [], []
        for text, starts in zip(utf8(batch["text"]), batch["starts"], strict=True):
            words = text.split()
            change = np.zeros(len(words) + 1, dtype=np.int64)
            at = starts.values.to_numpy()
            np.add.at(change, at, 1)
            np.add.at(change, at + WINDOW, -1)
            gone = np.cumsum(change)[:-1] > 0
            edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
            spans.append([{"first": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2])])
            counts.append(int(gone.sum()))
            whole.append(hashlib.sha256(b" ".join(words)).hexdigest())
            shas.append(hashlib.sha256(b" ".join(w for w, g in zip(words, gone) if not g)).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(whole), pa.array(counts, pa.int64()), pa.array(shas), pa.array(spans, _SPAN)],
            ["doc_id", "words_sha256", "n_removed", "kept_sha256", "removed"])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """What to remove from every document (doc_id, text), one row for each of theirs.

    ``removed`` lists the runs of words (first, end) covered by a window that
    also starts in a document with a smaller doc_id, ``n_removed`` counts
    their words, and ``kept_sha256`` is the digest of the other words joined by
    single spaces.  A null text has no words.  Repeated rows get equal results.
    Where rows share a doc_id but not their text, only the smallest text is
    searched for passages; the others, and rows without a doc_id, stay whole
    unless all their words are an earlier document's.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    profiles = stored(texts.mapInArrow(
        _profiles, "doc_id long, n_words long, words_sha256 string, counters array<bigint>"), "passage-profiles")
    originals = profiles.groupBy("words_sha256").agg(F.min("doc_id").alias("original"))
    profiles = profiles.join(originals, "words_sha256")
    anchors = (profiles.where(F.col("doc_id") == F.col("original"))
               .select("doc_id", F.explode("counters").alias("counter")))
    repeated = anchors.groupBy("counter").agg(F.count("*").alias("n")).where("n > 1").select("counter")
    likely = anchors.join(repeated, "counter").groupBy("doc_id").agg(F.collect_list("counter").alias("counters"))
    searched = stored(texts.join(likely, "doc_id").groupBy("doc_id").agg(
        F.min("text").alias("text"), F.first("counters").alias("counters")), "passage-texts")
    windows = searched.mapInArrow(_likely_windows, "doc_id long, at int, window long, check int")
    earliest = windows.groupBy("window", "check").agg(F.min("doc_id").alias("earliest"))
    starts = (windows.join(earliest, ["window", "check"]).where("earliest < doc_id")
              .groupBy("doc_id").agg(F.collect_list("at").alias("starts")))
    cut = searched.select("doc_id", "text").join(starts, "doc_id").mapInArrow(
        _cut, "doc_id long, words_sha256 string, n_removed long, kept_sha256 string, removed array<struct<first:bigint,end:bigint>>")
    copy = (F.col("doc_id") > F.col("original")) & (F.col("n_words") >= WINDOW)
    whole = F.array(F.struct(F.lit(0).cast("long").alias("first"), F.col("n_words").alias("end")))
    return profiles.drop("counters").join(cut, ["doc_id", "words_sha256"], "left").select(
        "doc_id", "n_words",
        F.when(copy, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).cast("long").alias("n_removed"),
        F.when(copy, F.lit(_NOTHING)).otherwise(F.coalesce("kept_sha256", "words_sha256")).alias("kept_sha256"),
        F.when(copy, whole).otherwise(F.coalesce("removed", F.array().cast("array<struct<first:bigint,end:bigint>>"))).alias("removed"))


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages of every document."""
    return repeated_passages(documents(spark, tables_dir))
