"""Finding benchmark items inside training documents.

Items may be quoted with small edits, so they are compared with the text by edit
distance.  Candidates come from an embedding of edit distance in Hamming
distance (after Chakraborty, Goldenberg and Koucky): a walk reads a sequence
word by word, and a random bit of the word just read decides whether it goes
on or reads that word again.  Two walks that part at an edit soon fall into
step again, so edited copies agree at most of their steps.  Each walk is
compared at a few sampled steps, which are hashed into one key.  Walks start
at every word of the items and of the texts, and are repeated until
quotations are found with TARGET_RECALL.  An equal key lines the item up with
an item-sized window, which is then verified by exact edit distance.

Benchmarks are read in slabs of bounded size, each sent to the tasks as one
index, so a benchmark of any length is searched in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmod.llm.stages import documents
from textmod.llm.words import Words, chunks, hash_words, mixed, utf8
from textmod.sources.tables import read_table

#: Share of an item's words that may differ.
MAX_EDITS = 0.2
#: Share of quotations with the most edits allowed that the walks and samples below are set to find, at least.
#: Unedited quotations are always found.
TARGET_RECALL = 0.95
#: Steps of a walk; items of fewer words are walked for as many steps as they have words.
STEPS = 16
WALKS = 3
#: Times that each walk is sampled, and steps in a sample.
SAMPLES = 2
SAMPLED_STEPS = 5
#: Different words that a sample must read to be looked up; fewer in items of under 16 words.
TELLING_WORDS = 4
#: Most item words indexed at a time (about 100 MB in a task).
SLAB_WORDS = 500_000

_FOLD = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalnum())
_HASH_BITS = 22
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def allowed_edits(n_words: int) -> int:
    """Most edits with which an item of so many words still counts as quoted."""
    return int(MAX_EDITS * n_words)


def folded(texts: list[bytes]) -> list[bytes]:
    """Texts with A-Z lower-cased and ASCII punctuation removed."""
    return [t.translate(_FOLD, _PUNCTUATION) for t in texts]


@cache
def _samples(span: int, walk: int) -> list[np.ndarray]:
    """The steps at which a walk of ``span`` steps is compared, for each of its samples."""
    rng = np.random.default_rng([span, walk])
    size = min(SAMPLED_STEPS, span)
    return [np.sort(rng.choice(span, size, replace=False)) for _ in range(SAMPLES)]


def walk_keys(hashes: np.ndarray, spans: list[int]) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
    """(span, keys, words read at each sampled step) for every sample of the walks that start at each word."""
    padded = np.concatenate([hashes, np.zeros(STEPS, np.uint64)])
    for walk in range(WALKS):
        bits = mixed(padded, 10 + walk)
        at, read = np.arange(len(hashes)), []
        for step in range(max(spans, default=0)):
            read.append(at)
            at = at + ((bits[at] >> np.uint64(step)) & np.uint64(1)).astype(np.int64)
        for span in spans:
            for n, steps in enumerate(_samples(span, walk)):
                key = np.full(len(hashes), (span * WALKS + walk) * SAMPLES + n, np.uint64)
                for step in steps:
                    key = key * _SPREAD + padded[read[step]]
                yield span, key ^ (key >> np.uint64(32)), [read[step] for step in steps]


@dataclass
class ItemIndex:
    """Keys of the walks over benchmark items, sorted, with the item and the first word sampled."""

    ids: list[int]
    words: list[np.ndarray]
    spans: list[int]
    keys: np.ndarray
    item: np.ndarray
    offset: np.ndarray
    seen: np.ndarray

    @staticmethod
    def build(ids: list[int], texts: list[str | None]) -> ItemIndex:
        hashed = hash_words(folded([(t or "").encode("utf-8", "replace") for t in texts]))
        sizes = np.diff(hashed.bounds)
        kept = np.flatnonzero(sizes)
        owner = np.repeat(np.arange(len(kept)), sizes[kept])
        start, end = hashed.bounds[kept][owner], hashed.bounds[kept + 1][owner]
        span = np.minimum(sizes[kept], STEPS)[owner]
        spans = np.unique(span).tolist()
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        telling = np.clip(sizes[kept] // 4, 2, TELLING_WORDS)
        for steps, keys, read in walk_keys(hashed.hashes, spans):
            places = 1 + np.sum(np.diff(read, axis=0) > 0, axis=0)
            most = np.zeros(len(kept), np.int64)
            inside = np.flatnonzero((span == steps) & (read[-1] < end))
            np.maximum.at(most, owner[inside], places[inside])
            inside = inside[places[inside] >= np.minimum(telling, most)[owner[inside]]]
            found.append((keys[inside], read[0][inside]))
        keys, at = map(np.concatenate, zip(*found))
        order = np.argsort(keys, kind="stable")
        seen = np.zeros(1 << _HASH_BITS, dtype=bool)
        seen[keys >> np.uint64(64 - _HASH_BITS)] = True
        return ItemIndex([ids[i] for i in kept], [hashed.hashes[hashed.bounds[i]:hashed.bounds[i + 1]] for i in kept],
                         spans, keys[order], owner[at[order]], (at - start[at])[order], seen)

    def candidates(self, words: Words) -> np.ndarray:
        """Distinct (item, word at which the item would start) pairs that share a key."""
        pairs = [np.zeros((0, 2), np.int64)]
        for _, keys, read in walk_keys(words.hashes, self.spans):
            at = np.flatnonzero(self.seen[keys >> np.uint64(64 - _HASH_BITS)])
            low = np.searchsorted(self.keys, keys[at], "left")
            n = np.searchsorted(self.keys, keys[at], "right") - low
            hit = np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            pairs.append(np.stack([self.item[hit], np.repeat(read[0][at], n) - self.offset[hit]], axis=1))
        return np.unique(np.concatenate(pairs), axis=0)


def _distances(item: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For every end in ``text``, the least edits that turn ``item`` into some run of words ending there."""
    rows = np.arange(len(item) + 1)
    column, out = rows.copy(), np.empty(len(text) + 1, dtype=np.int64)
    out[0] = column[-1]
    for j, word in enumerate(text):
        moved = column + 1
        moved[1:] = np.minimum(moved[1:], column[:-1] + (item != word))
        moved[0] = 0
        column = np.minimum.accumulate(moved - rows) + rows
        out[j + 1] = column[-1]
    return out


def best_match(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Edits, start and end of the run of ``text`` closest to ``item``."""
    ends = _distances(item, text)
    end = int(np.argmin(ends))
    starts = _distances(item[::-1], text[:end][::-1])
    return int(ends[end]), end - int(np.argmin(starts)), end


def _leaks(index: ItemIndex, hashed: Words) -> Iterator[tuple[int, int, int, int, int]]:
    """(text, item number, first word, words, edits) of every verified leak in a chunk of texts."""
    done: dict[tuple[int, int], int] = {}
    hashes, bounds = hashed.hashes, hashed.bounds
    for item, start in index.candidates(hashed):
        words = index.words[item]
        allowed = allowed_edits(len(words))
        middle = min(max(start + len(words) // 2, 0), len(hashes) - 1)
        text = int(np.searchsorted(bounds, middle, "right")) - 1
        low = max(start - allowed, bounds[text], done.get((text, item), 0))  # behind a leak already reported
        high = min(start + len(words) + allowed, bounds[text + 1])
        window = hashes[low:max(low, high)]
        if np.isin(words, window).sum() < len(words) - allowed:
            continue  # every missing word costs an edit
        edits, first, end = best_match(words, window)
        if edits <= allowed:
            done[text, item] = int(low) + end
            yield text, int(item), int(low) + first - int(bounds[text]), end - first, edits


def _slabs(items: DataFrame) -> Iterator[ItemIndex]:
    ids, texts, size = [], [], 0
    for row in items.select("item_id", "text").orderBy("item_id", "text").toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        size += (row["text"] or "").count(" ") + 1
        if size >= SLAB_WORDS:
            yield ItemIndex.build(ids, texts)
            ids, texts, size = [], [], 0
    yield ItemIndex.build(ids, texts)


def benchmark_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per benchmark item found in a document.

    ``first_word`` and ``n_words`` give the place, counted in words without
    punctuation; ``edits`` is the number of words that differ.  Null and
    empty texts hold no items, and an item without words is found nowhere.  An
    item of under five words allows no edit; whether one is a leak is for the
    caller to say.
    """
    found = None
    for index in _slabs(items):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                texts, ids = utf8(batch["text"]), batch["doc_id"]
                for a, b in chunks(texts):
                    hashed = hash_words(folded(texts[a:b]))
                    if len(hashed.hashes) and (rows := list(_leaks(index, hashed))):
                        text, item, *rest = map(list, zip(*rows))
                        yield pa.RecordBatch.from_arrays(
                            [ids.take(pa.array([a + t for t in text])), pa.array([index.ids[i] for i in item], pa.int64()),
                             *(pa.array(x, pa.int32()) for x in rest)],
                            ["doc_id", "item_id", "first_word", "n_words", "edits"])

        part = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            search, "doc_id long, item_id long, first_word int, n_words int, edits int")
        found = part if found is None else found.unionAll(part)
    return found


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return benchmark_leaks(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
