"""How text filters interact: what each one removes in every order they can run in.

Five filters judge a document: too few words, too few distinct words, too many
capitals, symbols, and a copy of an earlier document. Which filter gets the
credit for a removal depends on their order, so all orders are compared:

1. Every document is reduced to the set of filters it fails, and documents are
   counted per part and set. There are at most 32 sets, so what follows is
   independent of the number of documents.
2. A set is a row of a mask matrix: 0 for a filter it fails, infinity for one it
   passes. An order is a row of a position matrix, the inverse of its
   permutation. Their min-plus product is the step at which each order removes
   the documents of each set.
3. The counts are scattered to those steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail.llm.texts import text_function

FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 3
SYMBOLS = b"#$%&*|"

_CAPITALS = bytes(range(65, 91))
_NEVER = len(FILTERS)
_COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def failed_alone(text: str) -> int:
    """The filters A to D that a text fails, as bits 0 to 3."""
    raw = text.encode()
    words = raw.split()
    capitals = len(raw) - len(raw.translate(None, _CAPITALS))
    return ((len(words) < MIN_WORDS) | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
            | (100 * capitals > MAX_CAPITAL_PERCENT * len(text)) << 2
            | (len(raw) != len(raw.translate(None, SYMBOLS))) << 3)


def failed_filters(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   part_col: str = "lang") -> DataFrame:
    """``id``, ``part`` and the ``failed`` filters of every document, as bits 0 (A) to 4 (E).

    E fails a document whose text some smaller id has, too. Null texts are
    empty, null parts are the empty string. A null id is not larger than any.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    alone = text_function(lambda value: (failed_alone(value),), "value int")
    judged = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"), alone(text)["value"].alias("alone"))
    # The join is on text and id, so the copies of a frequent text spread over all tasks.
    first = (judged.where("id is not null").groupBy("digest").agg(F.min("id").alias("id"))
             .withColumn("is_first", F.lit(True)))
    copy = F.col("is_first").isNull() & F.col("id").isNotNull()
    return judged.join(first, ["digest", "id"], "left").select(
        "id", "part", F.col("alone").bitwiseOR(F.when(copy, 16).otherwise(0)).alias("failed"))


def filter_interactions(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        part_col: str = "lang") -> DataFrame:
    """What every filter does at every step of every order, for each part of the documents.

    One row per part, order of the filters and step (from 1), with counts of
    documents: ``kept`` after the step, ``removed`` by it, ``redundant`` (its
    filter fails them, but they were gone before), ``unique_fails`` (only its
    filter fails them), ``good_lost`` and ``toxic_lost`` (removed by it and
    labelled ``quality`` 1 or ``toxic`` 1) and ``shapley`` (all that its filter
    removes, summed over the orders). Repeated rows count each time, except
    that several labels of a document count as one, 1 if any is. No documents
    give no rows.
    """
    known = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    counts = (failed_filters(docs, id_col, text_col, part_col).join(known, "id", "left")
              .groupBy("part", "failed").agg(F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                                             F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))
    # At most 32 sets of filters a part.
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("sets"))
    return parts.mapInArrow(_all_orders, "part string, filter_order string, step int, "
                            + ", ".join(f"{name} long" for name in _COUNTS))


def _all_orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    orders = np.array(list(permutations(range(len(FILTERS)))))
    names = ["".join(FILTERS[f] for f in order) for order in orders]
    for batch in batches:
        for part, sets in zip(*(column.to_pylist() for column in batch.columns)):
            weights = np.zeros((3, 1 << len(FILTERS)), np.int64)
            for s in sets:
                weights[:, s["failed"]] = s["n"], s["good"], s["toxic"]
            counts = interaction_counts(orders, weights)
            yield pa.RecordBatch.from_pydict({
                "part": [part] * counts[0].size, "filter_order": np.repeat(names, len(FILTERS)),
                "step": np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(orders)),
                **{name: values.ravel() for name, values in zip(_COUNTS, counts)}})


def removal_steps(orders: np.ndarray) -> np.ndarray:
    """The step (from 0) at which each order removes each set of failed filters; 5 if never."""
    fails = np.arange(1 << len(FILTERS))[:, None] >> np.arange(len(FILTERS)) & 1
    masks = np.where(fails == 1, 0, _NEVER)
    positions = np.argsort(orders, axis=1)
    return np.minimum((masks[None] + positions[:, None]).min(axis=2), _NEVER)


def interaction_counts(orders: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """The counts of all orders and steps, from the numbers of all, good and toxic documents of each set."""
    steps = removal_steps(orders)
    cells = np.arange(len(orders))[:, None] * (_NEVER + 1) + steps

    def scattered(weight: np.ndarray) -> np.ndarray:
        into = np.zeros(len(orders) * (_NEVER + 1), np.int64)
        np.add.at(into, cells, np.broadcast_to(weight, cells.shape))
        return into.reshape(len(orders), -1)[:, :_NEVER]

    removed, good, toxic = map(scattered, weights)
    sets = np.arange(1 << len(FILTERS))
    failing = np.array([weights[0, sets >> f & 1 == 1].sum() for f in range(len(FILTERS))])
    credit = np.zeros(len(FILTERS), np.int64)
    np.add.at(credit, orders, removed)
    return [weights[0].sum() - removed.cumsum(axis=1), removed, failing[orders] - removed,
            weights[0][1 << orders], good, toxic, credit[orders]]
