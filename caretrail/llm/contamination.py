"""Finding benchmark items inside training documents.

Items are short and documents may be very long, so their Jaccard similarity
says little; what counts is containment, the share of an item's distinct
five-word shingles that the document holds. The search is size-partitioned:

1. A Bloom filter holds the shingles of all items. A document with fewer of
   them than the least item needs contains none and is done with.
2. Items fall into size classes (powers of two of their shingle count). For
   each class present, the other documents are cut into overlapping windows of
   twice that size, so that a passage and the window around it are of like size
   and a contained item agrees with it on many MinHash values. A document with a
   window that shares a value with an item of its class is a candidate.
3. Candidates are verified by counting the item's shingles, word for word, over
   the whole document.

An item of fewer than five words is one shingle, which is looked up as it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail.llm.texts import text_function, words_of

SHINGLE_WORDS = 5
HASHES = 64
MIN_FILTER_BITS, MAX_FILTER_BITS = 20, 28  # the Bloom filter has 2^20 to 2^28 bits, 32 MB at most

# Odd multipliers, one for each hash function, fixed by their seed.
_MULTIPLIERS = np.random.default_rng(7).integers(1, 2**63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
_CHUNK = 1 << 14  # shingles hashed at once


def shingle_codes(words: list[bytes], size: int = SHINGLE_WORDS) -> np.ndarray:
    """A 64-bit code of every ``size`` consecutive words; empty for fewer words."""
    n = len(words) - size + 1
    if n < 1:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    mixed = np.zeros(n, np.uint64)
    for i in range(size):
        mixed = (mixed ^ codes[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def size_class(shingles: int) -> int:
    """The smallest power of two, from 8, that is no smaller than the count."""
    return max(8, 1 << (shingles - 1).bit_length())


def window_keys(codes: np.ndarray, sizes: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each size its MinHash keys (HASHES x windows) of windows of 2 * size shingles, one every ``size``.

    ``sizes`` are ascending powers of two; larger blocks' minima come from smaller ones'.
    """
    size = min(sizes[0], _CHUNK)
    # Repeating the last shingle fills the last block without changing its minimum.
    codes = np.pad(codes, (0, -len(codes) % size), "edge")
    blocks = np.concatenate([_halved(codes[at:at + _CHUNK] * _MULTIPLIERS[:, None], size)
                             for at in range(0, len(codes), _CHUNK)], axis=1)
    for wanted in sizes:
        while size < wanted:
            if blocks.shape[1] % 2:
                blocks = np.concatenate([blocks, blocks[:, -1:]], axis=1)
            blocks, size = _halved(blocks, 2), 2 * size
        yield size, _spread(np.minimum(blocks, np.concatenate([blocks[:, 1:], blocks[:, -1:]], axis=1)), size)


def _halved(values: np.ndarray, size: int) -> np.ndarray:
    """Minima of every ``size`` (a power of two) columns."""
    while size > 1:
        values, size = np.minimum(values[:, ::2], values[:, 1::2]), size // 2
    return values


def _spread(least: np.ndarray, size: int) -> np.ndarray:
    """Keys that differ between size classes and hash functions."""
    salt = np.arange(HASHES, dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F) + np.uint64(size)
    keys = (least ^ salt[:, None]) * np.uint64(0x9E3779B97F4A7C15)
    return keys ^ (keys >> np.uint64(32))


def _item_parts(text: str) -> tuple[list[str], list[int], list[int], int]:
    """Distinct shingles of an item, their codes, the keys to find it by, and its words if they are fewer than five."""
    words = words_of(text)
    size = min(len(words), SHINGLE_WORDS)
    if not size:
        return [], [], [], 0
    codes = shingle_codes(words, size)
    shingles = dict.fromkeys(b" ".join(words[i:i + size]).decode() for i in range(len(codes)))
    if size < SHINGLE_WORDS:
        keys = codes
    else:
        keys = _spread((codes * _MULTIPLIERS[:, None]).min(axis=1, keepdims=True), size_class(len(shingles)))[:, 0]
    return list(shingles), np.unique(codes).view(np.int64).tolist(), keys.view(np.int64).tolist(), size % SHINGLE_WORDS


def _key_filter(keys: DataFrame) -> np.ndarray:
    """A Bloom filter of the longs in column ``key``, as bytes.

    It has at least 64 bits a key until it reaches its greatest size. A key sets
    two bits: its lowest bits name one, the next ones the other.
    """
    bits = min(MAX_FILTER_BITS, max(MIN_FILTER_BITS, (64 * keys.count()).bit_length()))
    mask = (1 << bits) - 1
    slots = F.array(F.expr(f"key & {mask}L"), F.expr(f"shiftright(key, {bits}) & {mask}L"))
    words = (keys.select(F.explode(slots).alias("slot")).groupBy(F.shiftright("slot", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toArrow())
    present = np.zeros(1 << (bits - 6), np.int64)
    present[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return present.view(np.uint8)


def _may_hold(present: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys may be in a filter; all that are in it, and few others."""
    keys = keys.view(np.int64)
    bits = 8 * len(present)
    first = keys & (bits - 1)
    found = present[first >> 3] >> (first & 7) & 1 == 1
    second = keys[found] >> (bits.bit_length() - 1) & (bits - 1)
    found[found] = present[second >> 3] >> (second & 7) & 1 == 1
    return found


def contained_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_id_col: str = "item_id", item_text_col: str = "text",
                    min_containment: float = 0.8) -> DataFrame:
    """One row for each document and item it contains: the two ids, ``containment`` and ``shared_shingles``.

    ``containment`` is the share of the item's distinct five-word shingles
    found anywhere in the document; case and punctuation do not matter. An item
    of fewer words is one shingle. Null texts count as empty; items without a
    word are never reported. Repeated document or item ids are taken as one
    document or item; rows with a null id cannot be named and are left out.
    """
    spark = docs.sparkSession
    parts = text_function(_item_parts, "shingles array<string>, codes array<long>, keys array<long>, few_words int")
    keyed = (items.where(F.col(item_id_col).isNotNull()).select(F.col(item_id_col).alias("item_id"), parts(item_text_col).alias("parts"))
             .select("item_id", "parts.*").where("size(shingles) > 0").checkpoint())
    wanted = keyed.select("item_id", F.explode("shingles").alias("shingle")).distinct()
    # At most 30 size classes and 4 lengths of short items come to the driver.
    shapes = keyed.groupBy("few_words", F.ceil(F.log2(F.size("shingles"))).alias("class")).agg(
        F.min(F.size("shingles")).alias("least"), F.max(F.size("shingles")).alias("most")).collect()
    sizes = sorted({size_class(shape["most"]) for shape in shapes if not shape["few_words"]})
    short = sorted({shape["few_words"] for shape in shapes} - {0})
    least = min((min_containment * shape["least"] for shape in shapes if not shape["few_words"]), default=0)
    present = spark.sparkContext.broadcast(_key_filter(keyed.select(F.explode(F.concat("codes", "keys")).alias("key")).distinct()))

    def traces(text: str) -> tuple[list[int], list[str]]:
        return item_traces(words_of(text), sizes, short, least, present.value)

    found = (docs.where(F.col(id_col).isNotNull())
             .select(F.col(id_col).alias("doc_id"), text_function(traces, "keys array<long>, shingles array<string>")(text_col).alias("traces"))
             .select("doc_id", "traces.*").where("size(keys) > 0").checkpoint())
    index = keyed.select("item_id", F.explode("keys").alias("key")).distinct()
    pairs = found.select("doc_id", F.explode("keys").alias("key")).join(index, "key").select("doc_id", "item_id").distinct()
    held = found.select("doc_id", F.explode("shingles").alias("shingle")).distinct()
    shared = pairs.join(wanted, "item_id").join(held, ["doc_id", "shingle"]).groupBy("doc_id", "item_id").agg(
        F.count("*").alias("shared_shingles"))
    return (shared.join(wanted.groupBy("item_id").agg(F.count("*").alias("item_shingles")), "item_id")
            .withColumn("containment", F.col("shared_shingles") / F.col("item_shingles"))
            .where(F.col("containment") >= min_containment)
            .select(F.col("doc_id").alias(id_col), F.col("item_id").alias(item_id_col), "containment", "shared_shingles"))


def item_traces(words: list[bytes], sizes: list[int], short: list[int], least: float,
                present: np.ndarray) -> tuple[list[int], list[str]]:
    """Keys and shingles that a document may share with items; no keys if it cannot contain one.

    ``sizes`` are the size classes of the items, ``short`` the lengths of those
    of fewer than five words, ``least`` the shingles that the least other needs.
    """
    keys, shingles = [], {}
    for size in short:
        codes = shingle_codes(words, size)
        there = np.flatnonzero(_may_hold(present, codes))
        keys.append(codes[there])
        shingles.update((b" ".join(words[i:i + size]).decode(), None) for i in there)
    codes = shingle_codes(words)
    there = np.flatnonzero(_may_hold(present, codes))
    long = dict.fromkeys(b" ".join(words[i:i + SHINGLE_WORDS]).decode() for i in there)
    if sizes and long and len(long) >= least:
        keys += [found[_may_hold(present, found)] for _, found in window_keys(codes, sizes)]
        shingles.update(long)
    if not keys:
        return [], []
    return np.unique(np.concatenate(keys)).view(np.int64).tolist(), list(shingles)


def decontaminate(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the documents that contain an item; all other rows and columns stay as they are."""
    leaks = contained_items(docs, items, id_col, **options).select(F.col(id_col).alias("_leaked")).distinct()
    return docs.join(leaks, docs[id_col] == leaks["_leaked"], "left_anti")
