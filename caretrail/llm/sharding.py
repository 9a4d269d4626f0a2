"""Sharding documents by a k-d tree over their metadata.

All documents start in one node. A node that is to become several shards is
split along its widest metadata dimension at the weighted median, so that each
side gets its share of the bytes, until every leaf is one shard. Similar
documents end up together and shards differ by little more than one document.

Medians are found without sorting: a dimension's values are ordered codes of
62 bits, and each pass sums the bytes by the next 12 bits of the codes that are
still in question, for all nodes of a level at once. Equal values are told
apart by a hash of the document id, so one value may span several shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CODE_BITS = 62
DIGIT_BITS = 12
SLOT_ROWS = 50_000


def dimension_code(value: Column, is_number: bool) -> Column:
    """A code of 31 bits: equal values are equal, and numbers keep their order.

    Null is the smallest code. Numbers are cut to 0 ... 2^31 - 2.
    """
    code = (F.least(F.greatest(value.cast("double"), F.lit(0.0)), F.lit(2.0**31 - 2)).cast("long") + 1 if is_number
            else F.pmod(F.xxhash64(value), F.lit((1 << 31) - 1)) + 1)
    return F.coalesce(F.when(value.isNotNull(), code), F.lit(0))


def with_shards(docs: DataFrame, shards: int, dimensions: list[str], id_col: str = "doc_id",
                size: Column | None = None, text_col: str = "text", carry: tuple[Column, ...] = ()) -> DataFrame:
    """One row per document: its id, the columns of ``carry``, ``size``, ``shard`` (from 0) and
    ``slot`` (gapless from 0 in its shard).

    ``size`` defaults to the text's UTF-8 bytes plus 1 (null: 1) and is what
    the shards share evenly. ``dimensions`` are columns of ``docs``, numbers
    or strings. Nulls are values of their own. Rows that are equal in id and
    all dimensions cannot be told apart and stay together.
    """
    numeric = {f.name for f in docs.schema if f.dataType.typeName() in (
        "byte", "short", "integer", "long", "float", "double", "decimal")}
    size = F.coalesce(F.octet_length(text_col), F.lit(0)) + 1 if size is None else size
    tie = F.shiftrightunsigned(F.xxhash64(id_col), 33)
    rows = docs.select(
        F.col(id_col).alias("id"), F.struct(F.lit(0), *carry).alias("carried"), size.cast("long").alias("size"),
        *(F.shiftleft(dimension_code(F.col(d), d in numeric), 31).bitwiseOR(tie).alias(f"d{i}")
          for i, d in enumerate(dimensions))).checkpoint()
    codes = [f"d{i}" for i in range(len(dimensions))]
    leaves = {0: shards}  # the first shard of each node and how many it will be
    node = F.lit(0)
    while any(n > 1 for n in leaves.values()):
        open_nodes = {first: n for first, n in leaves.items() if n > 1}
        cuts = _weighted_cuts(rows.withColumn("node", node), codes, open_nodes)
        step = node
        for first, (code, limit) in cuts.items():
            left = open_nodes[first] // 2
            step = F.when((node == first) & (F.col(code) > limit), first + left).otherwise(step)
            leaves[first], leaves[first + left] = left, open_nodes[first] - left
        for first in open_nodes.keys() - cuts.keys():  # a node without rows
            leaves[first] = 1
        rows = rows.withColumn("_node", step).checkpoint()
        rows = rows.drop("node").withColumnRenamed("_node", "node")
        node = F.col("node")
    names = rows.schema["carried"].dataType.names[1:]
    return _numbered(rows.select("id", "carried", "size", node.alias("shard"))).select(
        F.col("id").alias(id_col), *(F.col("carried")[name].alias(name) for name in names), "size", "shard", "slot")


def _weighted_cuts(rows: DataFrame, codes: list[str], nodes: dict[int, int]) -> dict[int, tuple[str, int]]:
    """For each node its widest dimension and the last code of its left side.

    Only sums by node and digit come to the driver: at most 2^12 a node.
    """
    rows = rows.where(F.col("node").isin(list(nodes)))
    spread = rows.groupBy("node").agg(F.sum("size").alias("size"), *(
        f(F.shiftright(c, 31)).alias(f"{name}_{c}") for c in codes for name, f in (("min", F.min), ("max", F.max)))).collect()
    whole = {c: max(1, max(r[f"max_{c}"] for r in spread) - min(r[f"min_{c}"] for r in spread)) for c in codes} if spread else {}
    widest = {r["node"]: max(codes, key=lambda c: (r[f"max_{c}"] - r[f"min_{c}"]) / whole[c]) for r in spread}
    # Bytes still to pass from the left, and the leading bits of the median found so far.
    wanted = {r["node"]: r["size"] * (nodes[r["node"]] // 2) / nodes[r["node"]] for r in spread}
    prefix = dict.fromkeys(wanted, 0)
    code = F.coalesce(*(F.when(F.col("node") == n, F.col(c)) for n, c in widest.items())) if widest else None
    known = 0
    while widest and known < CODE_BITS:
        bits = min(DIGIT_BITS, CODE_BITS - known)
        rest = CODE_BITS - known - bits
        inside = F.lit(False)
        for n, p in prefix.items():
            inside |= (F.col("node") == n) & (F.shiftright(code, CODE_BITS - known) == p)
        sums = (rows.where(inside).groupBy("node", F.shiftright(code, rest).alias("lead"))
                .agg(F.sum("size").alias("size")).collect())
        for n in prefix:
            own = sorted((r["lead"], r["size"]) for r in sums if r["node"] == n)
            for lead, size in own:
                prefix[n] = lead
                if wanted[n] <= size or lead == own[-1][0]:
                    break
                wanted[n] -= size
        known += bits
    return {n: (widest[n], prefix[n]) for n in widest}


def _numbered(rows: DataFrame) -> DataFrame:
    """Add ``slot``, gapless from 0 in each shard, without gathering a shard in one task.

    Rows fall into buckets of about ``SLOT_ROWS`` by a hash of their id; a
    row's slot is its place in its bucket plus the sizes of the buckets before.
    """
    buckets = max(1, rows.count() // SLOT_ROWS)
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("id", F.lit(5)), F.lit(buckets)))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = (rows.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
             .select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")))
    place = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("id"))
    return (rows.withColumn("place", place).join(bases, ["shard", "bucket"])
            .select("id", "carried", "size", "shard", (F.col("base") + F.col("place") - 1).alias("slot")))


def write_shards(docs: DataFrame, placed: DataFrame, folder: str, id_col: str = "doc_id",
                 rows_per_file: int = 1_000_000) -> None:
    """Write whole documents as Parquet, one folder per shard, in the order of their slots.

    A shard is written by as many tasks as it has files.
    """
    chunk = F.floor(F.col("slot") / rows_per_file)
    (docs.join(placed.select(id_col, "shard", "slot"), id_col)
     .repartition("shard", chunk).sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(folder))
