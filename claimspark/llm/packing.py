"""Packing tokenised documents into training sequences of fixed length, best fit first.

Documents are tokenised once, and only those longer than a sequence are cut.
The pieces are then placed in decreasing length, each into the open sequence
that it fills most tightly. A segment tree over the remaining capacities
finds that sequence in logarithmic time. Each task packs the documents that
it reads, in pools of millions of tokens, so that tokens never move between
machines and memory stays bounded. Small partitions are read together, so
that every task fills a pool and few sequences stay part-filled.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.session import ship_package

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
POOL_TOKENS = 2_000_000
#: Bytes of text that a task reads at least, about as much as fills a pool.
TASK_BYTES = 8 << 20
VOCABULARY, RANKS = "byte_bpe_50k.json", "byte_bpe_50k.tiktoken"
PIECE_SCHEMA = ("doc_id long, piece int, start long, length long, ids array<int>, ids_crc32 long, "
                "sequence_id long, offset long")


class OpenSequences:
    """Open sequences by remaining capacity, under a segment tree that says where there are any."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.some = [0] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, sequence: int, room: int) -> None:
        self.by_room[room].append(sequence)
        node = room + self.leaves
        while node:
            self.some[node] += 1
            node >>= 1

    def tightest(self, length: int) -> tuple[int, int] | None:
        """Take out the sequence with the least room that is at least ``length``: its number and room."""
        some, node = self.some, length + self.leaves
        if not some[node]:
            # Up to the first larger neighbour that holds any, then down to its smallest.
            while node > 1 and (node & 1 or not some[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if some[2 * node] else 2 * node + 1
        room = node - self.leaves
        while node:
            some[node] -= 1
            node >>= 1
        return self.by_room[room].pop(), room


def best_fit(lengths: Sequence[int], capacity: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence and offset of each piece, and the number of sequences. Equal lengths keep their order."""
    sequence, offset, n = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    still_open = OpenSequences(capacity)
    for i in np.argsort(-np.asarray(lengths), kind="stable").tolist():
        length = int(lengths[i])
        found = still_open.tightest(length)
        if found is None:
            found, n = (n, capacity), n + 1
        sequence[i], room = found
        offset[i] = capacity - room
        if room > length:
            still_open.add(found[0], room - length)
    return sequence, offset, n


class Tokens(dict):
    """Little-endian 32-bit token ids of texts, by remembered words.

    The tokenizer splits a text into words, marks and spaces before it
    looks up tokens, so each of these can be tokenised once and remembered.
    Its split is stated here for Latin letters, digits and common marks; a
    text with any other character goes to the tokenizer whole. Words are
    looked up in the same vocabulary's list of ranks, which is quicker.
    """

    letters = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u017f"
    split = re.compile(rf" ?[{letters}]+| ?[0-9]+|'(?:[stmd]|re|ve|ll)| ?[^\s{letters}0-9]+|\s+(?!\S)|\s+")
    other = re.compile("[^\t\n\r\x20-\x7e\xa1-\xb1\xb4-\xb8\xba\xbb\xbf-\u017f\u2013\u2014\u2018-\u201e\u2026\u20ac]")
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    limit = 100_000

    def __init__(self, folder: str) -> None:
        import tiktoken
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(os.path.join(folder, VOCABULARY))
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        with open(os.path.join(folder, RANKS), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.by_rank = tiktoken.Encoding("ranks", pat_str=self.pattern, mergeable_ranks=ranks, special_tokens={})

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        ids = self[word] = array("I", self.by_rank.encode_ordinary(word)).tobytes()
        return ids

    def of(self, text: str) -> bytes:
        return self.whole(text) if self.other.search(text) else b"".join(map(self.__getitem__, self.split.findall(text)))


_TOKENS: dict[str, Tokens] = {}


def _pack(folder: str, capacity: int, end: int, pool_tokens: int):
    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _TOKENS.get(folder) or _TOKENS.setdefault(folder, Tokens(folder))
        tail = np.array([end], "<u4").tobytes()
        first, pool, size = TaskContext.get().partitionId() << 40, [], 0
        for batch in batches:
            text = None
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = tokens.of(text.as_py() or "") + tail
                n, start, piece = len(ids) // 4, 0, 0
                while start < n:
                    length = (n - start - 1) % capacity + 1
                    pool.append((doc, piece, start, length, ids[4 * start:4 * (start + length)]))
                    start, piece = start + length, piece + 1
                size += n
                if size >= pool_tokens:
                    used = yield from _emit(pool, capacity, first)
                    first, pool, size = first + used, [], 0
            # Let go of this batch before the next one is read.
            del batch, text
            pa.default_memory_pool().release_unused()
        if pool:
            yield from _emit(pool, capacity, first)

    return placed


def _emit(pool: list[tuple], capacity: int, first: int) -> Iterator[pa.RecordBatch]:
    sequence, offset, used = best_fit([p[3] for p in pool], capacity)
    for at in range(0, len(pool), 1000):
        docs, piece, start, length, ids = zip(*pool[at:at + 1000], strict=True)
        edges = np.concatenate([[0], np.cumsum(length)]).astype("int32")
        lists = pa.ListArray.from_arrays(pa.array(edges), pa.array(np.frombuffer(b"".join(ids), "<i4")))
        yield pa.RecordBatch.from_arrays(
            [pa.array(docs, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
             pa.array(length, pa.int64()), lists, pa.array([zlib.crc32(i) for i in ids], pa.int64()),
             pa.array(first + sequence[at:at + 1000]), pa.array(offset[at:at + 1000])],
            names=["doc_id", "piece", "start", "length", "ids", "ids_crc32", "sequence_id", "offset"])
    return used


def pack_documents(docs: DataFrame, tokenizer_dir: str, doc_id: str = "doc_id", text: str = "text",
                   capacity: int = SEQUENCE_TOKENS, end: int = END_OF_DOCUMENT,
                   pool_tokens: int = POOL_TOKENS) -> DataFrame:
    """One row for each piece of a document: its tokens, their checksum, and its place in a sequence.

    Every document ends in the token ``end``; a null or empty text is that
    token alone. A longer document than ``capacity`` is cut into full pieces
    but for the first. ``ids_crc32`` covers the ids as little-endian 32-bit
    numbers. ``tokenizer_dir`` holds the vocabulary files on every executor. Rows
    that repeat an id are separate documents.
    """
    ship_package(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).coalesce(max(1, size // TASK_BYTES)) \
        .mapInArrow(_pack(tokenizer_dir, capacity, end, pool_tokens), PIECE_SCHEMA)
