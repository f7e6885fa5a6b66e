"""Packing documents into fixed-length token sequences.

Documents are tokenised, each closed by an end token, and cut into pieces no
longer than a sequence.  Pieces are packed longest first, each into the open
sequence with the least room that still holds it; a tree over the remaining
room finds that sequence in logarithmic time.  Packing works through a
partition in blocks of bounded size and needs no shuffle.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmod.llm.stages import documents

CONTEXT = 2048
#: Tokens gathered before a block is packed.
BLOCK_TOKENS = 1 << 20
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Longer texts are tokenised in pieces of about this many characters.
_PIECE_CHARS = 1 << 20


class OpenSequences:
    """Sequences by remaining room, with a tree that counts them over ranges of room."""

    def __init__(self, context: int):
        self.size = 1 << context.bit_length()
        self.counts = [0] * (2 * self.size)
        self.by_room: list[list[int]] = [[] for _ in range(context + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.size
        while node:
            self.counts[node] += change
            node >>= 1

    def put(self, room: int, sequence: int) -> None:
        self.by_room[room].append(sequence)
        self._count(room, 1)

    def take(self, needed: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) with the least room that is at least ``needed``."""
        node = needed + self.size
        if not self.counts[node]:
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.size
        self._count(room, -1)
        return room, self.by_room[room].pop()


def best_fit(lengths: list[int], context: int) -> list[list[int]]:
    """Pack pieces of the given lengths (at most ``context``): the piece numbers of every sequence."""
    sequences: list[list[int]] = []
    open_ = OpenSequences(context)
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        room, at = open_.take(lengths[i]) or (context, len(sequences))
        if at == len(sequences):
            sequences.append([])
        sequences[at].append(i)
        if room > lengths[i]:
            open_.put(room - lengths[i], at)
    return sequences


@cache
def _encoding(ranks: bytes):
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}), len(table)


def encode(ranks: bytes, text: str) -> list[int]:
    """Token ids of a text; a very long one is cut where a single space starts a word, which no token crosses."""
    encoding, _ = _encoding(ranks)
    ids: list[int] = []
    start = 0
    while len(text) - start > _PIECE_CHARS:
        cut = text.find(" ", start + _PIECE_CHARS)
        while cut > 0 and not (text[cut - 1].isalpha() and text[cut + 1:cut + 2].isalpha()):
            cut = text.find(" ", cut + 1)
        if cut < 0:
            break
        ids += encoding.encode_ordinary(text[start:cut])
        start = cut
    return ids + encoding.encode_ordinary(text[start:])


def decode(ranks: bytes, ids: list[int]) -> str:
    encoding, end = _encoding(ranks)
    return encoding.decode([i for i in ids if i != end])


SCHEMA = ("doc_ids array<bigint>, doc_offsets array<int>, segment_ends array<int>, "
          "input_ids binary, position_ids binary")


def _packed(pieces: list[tuple[int, int, np.ndarray]], context: int, end: int, id_type: type) -> pa.RecordBatch:
    sequences = best_fit([len(p[2]) for p in pieces], context)
    ids = np.full((len(sequences), context), end, dtype=id_type)
    positions = np.zeros((len(sequences), context), dtype=np.uint32)
    ends = []
    for row, members in enumerate(sequences):
        bounds = [0]
        for i in members:
            tokens = pieces[i][2]
            ids[row, bounds[-1]:bounds[-1] + len(tokens)] = tokens
            positions[row, bounds[-1]:bounds[-1] + len(tokens)] = np.arange(len(tokens))
            bounds.append(bounds[-1] + len(tokens))
        ends.append(bounds)
    return pa.RecordBatch.from_arrays([
        pa.array([[pieces[i][0] for i in s] for s in sequences], pa.list_(pa.int64())),
        pa.array([[pieces[i][1] for i in s] for s in sequences], pa.list_(pa.int32())),
        pa.array(ends, pa.list_(pa.int32())),
        pa.array([r.tobytes() for r in ids], pa.binary()), pa.array([r.tobytes() for r in positions], pa.binary()),
    ], ["doc_ids", "doc_offsets", "segment_ends", "input_ids", "position_ids"])


def pack_documents(docs: DataFrame, rank_file: str | None = None, context: int = CONTEXT) -> DataFrame:
    """Pack (doc_id, text) rows into sequences of ``context`` tokens; every token of every text is kept once.

    One row is one sequence of the packed matrix: ``input_ids`` holds
    ``context`` little-endian ids (2 bytes each, 4 for vocabularies over
    65,535) and ``position_ids`` as many 4-byte positions, which restart at 0
    in every segment.  ``segment_ends`` lists the cumulative segment lengths
    from 0; what follows the last is padding, filled with the end token.
    ``doc_ids`` and ``doc_offsets`` tell which document a segment comes from
    and at which of its tokens it starts.  An empty text is a lone end token; a
    null text is left out.

    ``rank_file`` is a file of BPE ranks, by default the multilingual one in
    the folder named by TOKENIZER_DIR.  It is read once, here.
    """
    with open(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = _encoding(shared.value)[1]
        id_type = np.uint16 if end < 1 << 16 else np.uint32
        pieces, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                tokens = np.array([*encode(shared.value, text.as_py()), end], dtype=id_type)
                pieces += [(doc_id.as_py(), at, tokens[at:at + context]) for at in range(0, len(tokens), context)]
                size += len(tokens)
                if size >= BLOCK_TOKENS:
                    yield _packed(pieces, context, end, id_type)
                    pieces, size = [], 0
        if pieces:
            yield _packed(pieces, context, end, id_type)

    texts = docs.where(F.col("text").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(pack, SCHEMA)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole corpus as packed token sequences."""
    return pack_documents(documents(spark, tables_dir))
