"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits, one majority vote of its shingles'
hashes each; similar documents differ in few bits. All pairs within the
radius are found:

1. Equal fingerprints are merged, so exact copies cost one row.
2. The 64 bits are cut into radius + 2 pieces. Two fingerprints within the
   radius agree on at least two pieces, so both fall into the bucket of those
   two pieces.
3. A bucket is compared bit-sliced: bit k of 64 fingerprints stands in one
   machine word, carry-save counters add up the differing bits of many pairs
   at once, and a block is left as soon as all its pairs exceed the radius.
   Buckets of more than ``BUCKET_ROWS`` fingerprints are cut into parts, and
   each pair of parts is a unit of its own, so no task gets a whole hot bucket.
4. A unit returns a spanning forest of its links, not all pairs; connected
   components then join the links of all units.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail.llm.components import connected_components
from caretrail.llm.texts import text_function

BUCKET_ROWS = 4096
SEED = 42


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The signed 64-bit SimHash of a text's word shingles.

    ASCII letters are lower-cased and words end at ASCII white space. Repeated
    shingles count each time. Fewer words than a shingle has form one shingle;
    a text without words has fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = (map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
                if len(words) >= shingle_words else [b" ".join(words)])
    digests = b"".join([xxhash.xxh64_digest(s, SEED) for s in shingles])
    # Sums over slices keep the unpacked bits of a very long text small.
    hashes = np.frombuffer(digests, np.uint8).reshape(-1, 8)
    votes = sum(np.unpackbits(hashes[i:i + 8192], axis=1).sum(axis=0, dtype=np.int64)
                for i in range(0, len(hashes), 8192))
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big", signed=True)


def with_fingerprint(docs: DataFrame, text_col: str = "text", shingle_words: int = 3,
                     name: str = "fingerprint") -> DataFrame:
    """``docs`` with each text's fingerprint as a long; a column of that name is replaced."""
    of = text_function(lambda text: (fingerprint(text, shingle_words),), "value long")
    return docs.withColumn(name, of(text_col)["value"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest id that can be reached over links,
    the document's own included. Null and empty texts have fingerprint 0 and
    are linked like any other. Repeated rows stay as they are; a null id stays
    null and never names a component unless no member has an id.
    """
    prints = with_fingerprint(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")),
                              "text", shingle_words).select("id", "fingerprint").checkpoint()
    first = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    roots = connected_components(linked_fingerprints(first.select("fingerprint"), radius))
    placed = first.join(roots, first.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (prints.join(placed.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint")
            .select(F.col("id").alias(id_col), "fingerprint", "component_id"))


def linked_fingerprints(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within the radius of each other."""
    edges = np.linspace(0, 64, radius + 3).round().astype(int)
    pieces = [((1 << int(hi)) - (1 << int(lo))) for lo, hi in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(pieces, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")))
                     for i, m in enumerate(signed)))
    members = prints.select("fingerprint", F.explode(keys).alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("rows")).where("rows > 1")
    parts = F.ceil(F.col("rows") / BUCKET_ROWS).cast("int")
    units = (members.join(shared, "bucket")
             .withColumn("parts", parts)
             .withColumn("part", F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("fingerprint", F.xxhash64("bucket", F.least("part", "other"),
                                               F.greatest("part", "other")).alias("unit")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit, values in _whole_units(batches):
            a, b = spanning_links(unit, values, radius)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return (units.repartition("unit").sortWithinPartitions("unit")
            .select("unit", "fingerprint").mapInArrow(compare, "a long, b long"))


def _whole_units(batches: Iterator[pa.RecordBatch], rows: int = 32_768) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted (unit, fingerprint) arrays of about ``rows`` rows that never cut a unit."""
    unit, values = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        unit = np.concatenate([unit, batch.column(0).to_numpy(zero_copy_only=False)])
        values = np.concatenate([values, batch.column(1).to_numpy(zero_copy_only=False)])
        if len(unit) >= rows and unit[0] != unit[-1]:
            end = int(np.searchsorted(unit, unit[-1]))
            yield unit[:end], values[:end]
            unit, values = unit[end:], values[end:]
    if len(unit):
        yield unit, values


def spanning_links(unit: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the fingerprints of each unit that are within the radius.

    ``unit`` is sorted. Returns two arrays: fingerprints and the one each is tied to.
    """
    n = len(prints)
    bits = np.unpackbits(prints.astype("<i8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    padded = np.zeros((64, -n % 64 + n), np.uint8)
    padded[:, :n] = bits.T
    planes = np.packbits(padded, axis=1, bitorder="little").view("<u8")
    ones = np.uint64(0xFFFFFFFFFFFFFFFF)
    flips = np.where(bits.T == 1, ones, np.uint64(0))
    ends = np.searchsorted(unit, unit, "right")
    root = np.arange(n)
    at, width = 0, max(1, radius.bit_length())
    while at < n:
        # Queries [at, to) against every later member of their units.
        to = min(n, at + 512)
        low, high = at // 64, -(-int(ends[to - 1]) // 64)
        places = np.arange(low * 64, high * 64)
        open_pairs = (places > np.arange(at, to)[:, None]) & (places < ends[at:to, None])
        over = ~np.packbits(open_pairs, axis=1, bitorder="little").view("<u8")
        counts = [np.zeros_like(over) for _ in range(width)]
        for k in range(64):
            carry = planes[k, low:high] ^ flips[k, at:to, None]
            for count in counts:
                carry, count[:] = carry & count, carry ^ count
            over |= carry
            if k % 8 == 7 and (over == ones).all():
                break
        else:
            near = np.unpackbits((~over).view(np.uint8), axis=1, bitorder="little")
            i, j = np.nonzero(near)
            i, j = i + at, j + low * 64
            # Of a signed number, bitwise_count would count the bits of the absolute value.
            close = np.bitwise_count((prints[i] ^ prints[j]).view(np.uint64)) <= radius
            root = _joined(root, i[close], j[close])
        at = to
    tied = np.flatnonzero(root != np.arange(n))
    return prints[tied], prints[root[tied]]


def _joined(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Roots after tying i[k] to j[k] for every k; each root is its tree's smallest member."""
    while True:
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            return root
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (further := root[root]).tobytes() != root.tobytes():
            root = further
