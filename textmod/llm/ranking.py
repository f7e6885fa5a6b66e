"""Ranked word search: the documents that fit a text best.

A document scores by the search words that it holds: rare words count for more,
repeats for ever less, and the more so in long documents.  Scores are sums of
integers, so they do not depend on the order in which work is done.

The first pass over the texts keeps how often each document has each search
word.  The second searches this table in shards.  A shard has a list for each
word, of its documents by id and of what the word adds to their scores, and
over all lists a sparse table that gives the maximum of any range in two reads.
The sum of these maxima bounds the score of every document within an interval.
The intervals with the highest bounds are opened first: split at the document
that a word adds most to, which is thereby scored.  An interval that cannot beat
the documents found so far is never opened.

Search texts are read in slabs of bounded size, so any number can be ranked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textmod.llm.stages import documents, stored
from textmod.llm.words import chunks, hash_words, utf8
from textmod.sources.tables import read_table

#: Documents listed for each search text.
LISTED = 20
#: Most words of search texts looked for at a time, about.
SLAB_WORDS = 1_000_000
#: Entries of all word lists in a shard, about (the sparse table takes some 80 bytes for each).
SHARD_ENTRIES = 1 << 20
# Intervals opened at a time.
_OPENED = 64

_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_NO_ROWS = np.zeros(0, np.int64)


@dataclass
class Searches:
    """Search texts: their ids, the distinct words of all, and each text's words (as positions) with repeats."""

    ids: list[int]
    vocabulary: np.ndarray
    words: list[tuple[np.ndarray, np.ndarray]]

    @staticmethod
    def build(ids: list[int], texts: list[str]) -> Searches:
        hashed = hash_words([t.encode("utf-8", "replace").translate(_TERMS) for t in texts])
        vocabulary, at = np.unique(hashed.hashes, return_inverse=True)
        return Searches(ids, vocabulary, [np.unique(at[a:b], return_counts=True) for a, b in zip(hashed.bounds, hashed.bounds[1:])])


@dataclass
class Best:
    """The highest-scoring documents so far, equal scores by id."""

    ids: np.ndarray = field(default_factory=lambda: _NO_ROWS)
    scores: np.ndarray = field(default_factory=lambda: _NO_ROWS)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids, ids[scores > 0]]), np.concatenate([self.scores, scores[scores > 0]])
        first = np.lexsort((ids, -scores))[:LISTED]
        self.ids, self.scores = ids[first], scores[first]

    def may_enter(self, bounds: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Whether documents with these bounds, and no smaller ids than these, could still be listed."""
        if len(self.ids) < LISTED:
            return bounds > 0
        return (bounds > self.scores[-1]) | ((bounds == self.scores[-1]) & (ids < self.ids[-1]))


class Shard:
    """The word lists of some documents, one after another, with a range-maximum table over them."""

    def __init__(self, ids: np.ndarray, documents_: np.ndarray, terms: np.ndarray, impacts: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, place = ids[by_id], np.empty(len(ids), np.int64)
        place[by_id] = np.arange(len(ids))
        keys = terms.astype(np.int64) * len(ids) + place[documents_]
        order = np.argsort(keys)
        self.keys, self.impacts = np.append(keys[order], np.iinfo(np.int64).max), np.append(impacts[order], 0)
        longest = int(np.bincount(terms).max()) if len(terms) else 0
        self.best = np.tile(np.arange(len(self.keys), dtype=np.int32), (max(1, longest.bit_length()), 1))
        for level in range(1, len(self.best)):
            half = 1 << (level - 1)
            left, right = self.best[level - 1, :-half], self.best[level - 1, half:]
            self.best[level, :-half] = np.where(self.impacts[left] >= self.impacts[right], left, right)

    def _highest(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position and value of the maximum of each range; an empty range has the value 0."""
        level = np.frexp(np.maximum(high - low, 1).astype(np.float64))[1] - 1
        left, right = self.best[level, low], self.best[level, np.maximum(high - (1 << level), 0)]
        a, b = self.impacts[left], self.impacts[right]
        return np.where(a >= b, left, right), np.where(high > low, np.maximum(a, b), 0)

    def search(self, words: np.ndarray, repeats: np.ndarray, best: Best) -> None:
        """Enter this shard's best documents for one search text into ``best``."""
        n = len(self.ids)
        first = words * n
        # An interval of documents: its first one, its range in every word's list, and its bound.
        start, low, high = np.zeros(1, np.int64), *(np.searchsorted(self.keys, first + x)[None] for x in (0, n))
        at, value = self._highest(low, high)
        value = value * repeats
        bound, split = value.sum(axis=1), at[[0], value.argmax(axis=1)]
        while len(bound):
            if len(bound) > _OPENED:
                order = np.argpartition(-bound, _OPENED)
                now, later = order[:_OPENED], order[_OPENED:]
            else:
                now, later = np.arange(len(bound)), np.zeros(0, np.int64)
            document = self.keys[split[now]] % n
            middle = np.searchsorted(self.keys, first + document[:, None])
            has = self.keys[middle] == first + document[:, None]
            best.add(self.ids[document], (np.where(has, self.impacts[middle], 0) * repeats).sum(axis=1))
            new_start = np.concatenate([start[now], np.minimum(document + 1, n - 1)])
            new_low, new_high = np.concatenate([low[now], middle + has]), np.concatenate([middle, high[now]])
            at, value = self._highest(new_low, new_high)
            value = value * repeats
            top = value.argmax(axis=1)
            start, low, high, bound, split = (
                np.concatenate([old[later], new]) for old, new in
                ((start, new_start), (low, new_low), (high, new_high), (bound, value.sum(axis=1)), (split, at[np.arange(len(top)), top])))
            open_ = best.may_enter(bound, self.ids[start])
            start, low, high, bound, split = (x[open_] for x in (start, low, high, bound, split))


def _slabs(items: DataFrame) -> Iterator[Searches]:
    """Search texts by id; several texts with one id are searched as one."""
    texts = items.where("item_id IS NOT NULL AND text IS NOT NULL").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(
        F.array_join(F.array_sort(F.collect_set("text")), " ").alias("text"))
    ids, found, size = [], [], 0
    for row in texts.orderBy("item_id").toLocalIterator():
        ids.append(row["item_id"])
        found.append(row["text"])
        size += len(row["text"]) // 5 + 1
        if size >= SLAB_WORDS:
            yield Searches.build(ids, found)
            ids, found, size = [], [], 0
    yield Searches.build(ids, found)


def _count_terms(vocabulary):
    """Each document's number of words, and which words of the vocabulary it has how often."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in batches:
            texts = utf8(batch["text"])
            for a, b in chunks(texts):
                hashed = hash_words([t.translate(_TERMS) for t in texts[a:b]])
                sizes = np.diff(hashed.bounds)
                at = np.minimum(np.searchsorted(known, hashed.hashes), max(0, len(known) - 1))
                found = np.flatnonzero(known[at] == hashed.hashes) if len(known) else _NO_ROWS
                own = np.repeat(np.arange(b - a), sizes)[found]
                keys, times = np.unique(own * len(known) + at[found], return_counts=True)
                offsets = pa.array(np.searchsorted(keys, np.arange(b - a + 1) * len(known)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(a, b - a), pa.array(sizes, pa.int64()),
                     pa.ListArray.from_arrays(offsets, pa.array(keys % max(1, len(known)), pa.int32())),
                     pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32()))], ["doc_id", "n_terms", "terms", "times"])

    return count


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        part = np.bincount(batch["terms"].flatten().to_numpy(), minlength=len(total))
        part[:len(total)] += total
        total = part
    term = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(term, pa.int32()), pa.array(total[term], pa.int64())], ["term", "df"])


def _search(searches, weights: np.ndarray, n_documents: int, n_terms: int, shard_entries: int):
    """The best documents of a task's part of the table, for every search text."""
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
        parts, size = [], 0
        for batch in batches:
            parts.append(batch)
            size += len(batch["terms"].flatten())
            if size >= shard_entries:
                yield shard(parts)
                parts, size = [], 0
        if size:
            yield shard(parts)

    def shard(parts: list[pa.RecordBatch]) -> Shard:
        table = pa.Table.from_batches(parts).combine_chunks()
        terms, times = (table[c].combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
        own = np.repeat(np.arange(len(table)), np.diff(np.concatenate([[0], np.cumsum(table["terms"].combine_chunks().value_lengths().to_numpy())])))
        length = 75 + 25 * table["n_terms"].to_numpy() * n_documents // n_terms
        return Shard(table["doc_id"].to_numpy(), own, terms, weights[terms] * (1_000_000_000 * times // (1000 * times + 12 * length[own])))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = searches.value
        best = [Best() for _ in asked.ids]
        for part in shards(batches):
            for (words, repeats), found in zip(asked.words, best):
                if len(words):
                    part.search(words, repeats, found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.array(asked.ids, np.int64), [len(b.ids) for b in best])),
             *(pa.array(np.concatenate([_NO_ROWS, *(getattr(b, c) for b in best)])) for c in ("ids", "scores"))], ["item_id", "doc_id", "score"])

    return search


def ranked_documents(docs: DataFrame, items: DataFrame, shard_entries: int = SHARD_ENTRIES) -> DataFrame:
    """(item_id, rank, doc_id, score): the LISTED best documents for the text of every item.

    Words are runs of letters and digits, A-Z lower-cased.  Documents that share
    no word with an item, and items without words, are not listed.  Equal scores
    go to the smaller doc_id.  Documents without a doc_id count in the
    statistics, but are not listed; a repeated row is listed as often as it occurs.
    """
    context, found = docs.sparkSession.sparkContext, None
    for searches in _slabs(items):
        counts = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            _count_terms(context.broadcast(searches.vocabulary)), "doc_id long, n_terms long, terms array<int>, times array<int>"), "term-counts")
        n_documents, n_terms = counts.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        weights = np.zeros(len(searches.vocabulary), np.int64)
        for term, df in counts.select("terms").mapInArrow(_document_frequencies, "term int, df long").groupBy("term").agg(F.sum("df")).toLocalIterator():
            weights[term] = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1)))
        part = counts.where("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(
            _search(context.broadcast(searches), weights, n_documents, n_terms, shard_entries), "item_id long, doc_id long, score long")
        found = part if found is None else found.unionAll(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= LISTED).select("item_id", "rank", "doc_id", "score")


def benchmark_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents closest in words to every benchmark item."""
    return ranked_documents(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
