"""Secrets in documents, with multipart credentials linked.

Some parts give a secret away by themselves: an assignment to a name like
"password", an access key id, a long hexadecimal string. Others are common in
harmless text and are only *candidates*: a bare 40-character key, a user or
client id, an endpoint. A candidate is reported only when a part that completes
it stands in its scope: an id needs a secret, a bare key needs an id, an
endpoint needs a secret or an access key.

Spans come from Spark's own regular expressions: the lengths of a text's pieces
between the matches and of the matches themselves give every position. The
interval join of parts and candidates runs within each row over spans in order
of their places, so nothing is shuffled, a document's other columns are
untouched and time grows in proportion to the text.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretrail.llm.texts import free_name


class Part(NamedTuple):
    """A kind of part: its pattern, the group that must have ``least`` characters, and its role."""

    kind: str
    pattern: str
    group: int
    least: int
    role: str


# Sure parts, in the order in which spans of one start are listed.
SURE = (
    Part("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, "secret"),
    Part("access", r"AKIA[A-Z0-9]+", 0, 20, "access"),
    Part("hex", r"[0-9a-f]{24,}", 0, 24, "secret"),
)
CANDIDATES = (
    Part("bare_key", r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", 0, 40, "bare_key"),
    Part("account", r"""(?i)(?:user(?:name)?|login|(?:client|account|tenant|app)[_-]?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@_.-]+)""", 1, 3, "account"),
    Part("endpoint", r"""(?:https?|ftp|s3|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqps?)://[^\s"'<>]+""", 0, 10, "endpoint"),
)
# Which roles complete a candidate.
COMPLETED_BY = {"bare_key": ("access", "account"), "account": ("secret", "bare_key"), "endpoint": ("secret", "access")}
SCOPE_CHARS = 200
MASK = "[REDACTED]"

_SPAN = "struct<start: int, kind_order: int, kind: string, end: int, role: string>"
# A running fold copies what it has gathered at each step, so it gathers by blocks of this many elements.
BLOCK = 256
# Texts are cut into pieces of this many characters, so that a place in a long one is found without reading up to it.
PIECE_CHARS = 4096


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _running(items: Column, step: Callable[[Column, Column], tuple[Column, Column]], out: str) -> Column:
    """What ``step`` gives for each element in order, flattened: arrays of the type ``out``.

    ``step`` gets a position (0 at first) and an element, and returns the next
    position and an array. Time grows in proportion to the elements for any
    number that fits a row.
    """
    nothing = F.expr(f"cast(array() as array<{out}>)")

    def one(done: Column, item: Column) -> Column:
        at, found = step(done["at"], item)
        return F.struct(at.cast("int").alias("at"), F.concat(done["out"], found).alias("out"))

    def block(done: Column, items: Column) -> Column:
        begin = F.struct(F.element_at(done, -1)["at"].alias("at"), nothing.alias("out"))
        return F.concat(done, F.array(F.aggregate(items, begin, one)))

    def fold(items: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / BLOCK).cast("int")),
                             lambda i: F.slice(items, i * BLOCK + 1, F.lit(BLOCK)))
        begin = F.array(F.struct(F.lit(0).alias("at"), nothing.alias("out")))
        return F.flatten(F.transform(F.aggregate(blocks, begin, block), lambda done: done["out"]))

    return _with(items, lambda items: F.when(F.size(items) > 0, fold(items)).otherwise(nothing))


def _spans(text: Column, part: Part, order: int) -> Column:
    """All leftmost, non-overlapping places of a part, in code points, end exclusive."""
    pattern = F.lit(part.pattern)
    found = F.arrays_zip(F.split(text, part.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("all"),
                         F.regexp_extract_all(text, pattern, F.lit(part.group)).alias("part"))

    def step(at: Column, match: Column) -> tuple[Column, Column]:
        start = at + F.length(match["gap"])
        end = start + F.coalesce(F.length(match["all"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("kind_order"), F.lit(part.kind).alias("kind"),
                        end.alias("end"), F.lit(part.role).alias("role"))
        long_enough = F.coalesce(F.length(match["part"]), F.lit(-1)) >= part.least
        return end, F.when(long_enough, F.array(span)).otherwise(F.expr(f"cast(array() as array<{_SPAN}>)"))

    return F.when(text.rlike(part.pattern), _running(found, step, _SPAN)).otherwise(F.expr(f"cast(array() as array<{_SPAN}>)"))


def _first_reaching(spans: Column, place: Column) -> Column:
    """The first of one kind's spans that ends at ``place`` or later, null if none does; found by halving.

    Spans of one kind never overlap, so their ends ascend with their starts.
    """
    halvings = F.sequence(F.lit(0), F.ceil(F.log2(F.size(spans) + F.lit(1))).cast("int"))

    def halve(range_: Column, _: Column) -> Column:
        middle = F.floor((range_["low"] + range_["high"]) / 2).cast("int")
        reaches = F.get(spans, middle)["end"] >= place
        open_ = range_["low"] < range_["high"]
        return F.struct(F.when(open_ & ~reaches, middle + 1).otherwise(range_["low"]).alias("low"),
                        F.when(open_ & reaches, middle).otherwise(range_["high"]).alias("high"))

    return F.aggregate(halvings, F.struct(F.lit(0).alias("low"), F.size(spans).alias("high")), halve,
                       lambda range_: F.get(spans, range_["low"]))


def with_secrets(docs: DataFrame, text_col: str = "text", name: str = "secrets",
                 scope_chars: int = SCOPE_CHARS) -> DataFrame:
    """``docs`` with an array column of each whole text's secret spans, by start and kind.

    An element has ``start``, ``end`` (code points, end exclusive), ``kind`` and
    ``role``. Null and empty texts have an empty array. A column called ``name``
    is replaced; rows are neither dropped nor moved.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    kinds = [*SURE, *CANDIDATES]
    parts = free_name(docs, "parts")
    docs = docs.withColumn(parts, F.struct(*(_spans(text, part, i).alias(part.kind) for i, part in enumerate(kinds))))

    def of(part: Part) -> Column:
        return F.col(parts)[part.kind]

    def linked(part: Part) -> Column:
        """The candidates of one kind that a part in scope completes and no sure part covers."""
        partners = [other for other in kinds if other.role in COMPLETED_BY[part.role]]

        def reported(candidate: Column) -> Column:
            complete = [_first_reaching(of(other), candidate["start"] - scope_chars)["start"] <= candidate["end"] + scope_chars
                        for other in partners]
            covered = [_first_reaching(of(sure), candidate["end"])["start"] <= candidate["start"] for sure in SURE]
            return F.coalesce(reduce(or_, complete), F.lit(False)) & ~F.coalesce(reduce(or_, covered), F.lit(False))

        return F.when(F.size(of(part)) > 0, F.filter(of(part), reported)).otherwise(of(part))

    found = F.concat(*(of(part) for part in SURE), *(linked(part) for part in CANDIDATES))
    return docs.withColumn(name, F.array_sort(found)).drop(parts)


def redacted(docs: DataFrame, text_col: str = "text", scope_chars: int = SCOPE_CHARS) -> DataFrame:
    """``docs`` with every secret span in the text replaced by a mask; overlapping spans share one."""
    spans = free_name(docs, "secrets")
    text, found = F.col(text_col), F.col(spans)

    def mask(pieces: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            first = F.floor(start / PIECE_CHARS).cast("int")
            own = F.slice(pieces, first + 1, F.floor(end / PIECE_CHARS).cast("int") - first + 1)
            return F.substring(F.array_join(own, ""), start - first * PIECE_CHARS + 1, end - start)

        def step(at: Column, span: Column) -> tuple[Column, Column]:
            new = F.array(between(at, span["start"]), F.when(span["start"] < span["end"], MASK).otherwise(""))
            return (F.greatest(at, span["end"]),
                    F.when(span["start"] >= at, new).otherwise(F.expr("cast(array() as array<string>)")))

        # An empty span at the end brings the text after the last secret.
        length = F.length(text)
        end = F.struct(length.alias("start"), F.lit(0).alias("kind_order"), F.lit("").alias("kind"), length.alias("end"),
                       F.lit("").alias("role"))
        return F.array_join(_running(F.concat(found, F.array(end)), step, "string"), "")

    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE_CHARS}}}"), F.lit(0))
    clean = F.when(F.size(found) > 0, _with(pieces, mask)).otherwise(text)
    return with_secrets(docs, text_col, spans, scope_chars).withColumn(text_col, clean).drop(spans)
