"""Byte-level BPE encoding and decoding from a file of merge ranks.

A text is cut into pre-tokens by a split pattern. Lookup has two tiers: a
minimal perfect hash resolves pre-tokens that are vocabulary entries as a
whole, and the rest are merged pair by pair, lowest rank first, with a heap
over a linked list of their bytes. Results are exactly those of merging by
rank; the tiers only save work.
"""

from __future__ import annotations

import base64
import heapq
from functools import cached_property, lru_cache

import numpy as np
import regex
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail.llm.texts import Memo, free_name, text_function

# The pre-token pattern that the rank files of the GPT-2 family are made for.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


class MinimalPerfectHash:
    """Maps each of n known byte strings to its own slot among exactly n.

    Hash, displace and compress: keys fall into small buckets by their first
    hash; going from the largest bucket to the smallest, each takes the first
    displacement that sends all its keys to free slots. A slot keeps its key,
    so a string outside the set is recognised.
    """

    def __init__(self, entries: dict[bytes, int]):
        n = len(entries)
        self.buckets = max(1, n // 3)
        self.moves = np.zeros(self.buckets, np.uint32).tolist()
        self.slots: list[tuple[bytes, int] | None] = [None] * n
        groups: dict[int, list[tuple[int, bytes]]] = {}
        for key in entries:
            h = xxhash.xxh3_64_intdigest(key)
            groups.setdefault(h % self.buckets, []).append((h >> 20, key))
        for bucket, members in sorted(groups.items(), key=lambda x: (-len(x[1]), x[0])):
            move = 0
            while True:
                places = [self._slot(h, move) for h, _ in members]
                if len(set(places)) == len(places) and all(self.slots[p] is None for p in places):
                    break
                move += 1
            self.moves[bucket] = move
            for place, (_, key) in zip(places, members):
                self.slots[place] = (key, entries[key])

    def _slot(self, h: int, move: int) -> int:
        return ((h ^ (move * 0x9E3779B1)) * 0xD6E8FEB86659FD93 & 0xFFFFFFFFFFFFFFFF) % len(self.slots)

    def get(self, key: bytes) -> int | None:
        if not self.slots:
            return None
        h = xxhash.xxh3_64_intdigest(key)
        found, value = self.slots[self._slot(h >> 20, self.moves[h % self.buckets])]
        return value if found == key else None


class ByteBpe:
    """A byte-level BPE vocabulary: ``ranks`` maps each token's bytes to its id and merge rank."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.whole = MinimalPerfectHash(ranks)
        self.split = regex.compile(pattern).findall
        self.encoded = Memo(self._encode_piece)

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Read lines of a base64 token and its rank."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}, pattern)

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.encoded.__getitem__, self.split(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    @cached_property
    def tokens(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self.ranks.items()}

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode()
        whole = self.whole.get(data)
        ids = [whole] if whole is not None else self.merge(data)
        return np.array(ids, "<u4").tobytes()

    def merge(self, data: bytes) -> list[int]:
        """Ids of a pre-token that is no vocabulary entry itself."""
        rank, n = self.ranks.get, len(data)
        end = list(range(1, n + 1))        # where the part that begins here ends; 0 once merged away
        before = list(range(-1, n - 1))    # where the part in front begins
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(data[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if not middle or middle >= n or end[middle] != stop:
                continue  # one of the two parts has changed since
            end[i], end[middle] = stop, 0
            if stop < n:
                before[stop] = i
                if (r := rank(data[i:end[stop]])) is not None:
                    heapq.heappush(heap, (r, i, end[stop]))
            if i and (r := rank(data[(left := before[i]):stop])) is not None:
                heapq.heappush(heap, (r, left, stop))
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[data[i:end[i]]])
            i = end[i]
        return ids


@lru_cache(maxsize=2)
def _vocabulary(name: str, pattern: str) -> ByteBpe:
    """One vocabulary for all tasks of a Python worker."""
    return ByteBpe.from_file(SparkFiles.get(name), pattern)


def with_token_ids(docs: DataFrame, ranks_path: str, text_col: str = "text", name: str = "token_ids",
                   pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with each whole text's ids (little-endian unsigned 32-bit, binary) and its decoded bytes.

    Adds ``name`` and ``decoded``; columns of those names are replaced. Null
    texts count as empty and have no ids. Special tokens' strings are ordinary
    text.
    """
    file = _shipped(docs, ranks_path)

    def both(text: str) -> tuple[bytes, bytes]:
        vocabulary = _vocabulary(file, pattern)
        ids = vocabulary.encode(text)
        return ids, vocabulary.decode(ids)

    both_col = free_name(docs, "coded")
    coded = docs.withColumn(both_col, text_function(both, "ids binary, decoded binary")(text_col))
    return coded.withColumns({name: F.col(both_col)["ids"], "decoded": F.col(both_col)["decoded"]}).drop(both_col)


def _shipped(docs: DataFrame, path: str) -> str:
    """Send a vocabulary file to every executor; the name to find it by."""
    docs.sparkSession.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]
