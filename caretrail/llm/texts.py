"""Applying a Python function to a text column, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type


def text_function(function: Callable[[str], tuple], fields: str) -> Callable[[str | Column], Column]:
    """A column function that returns a struct of ``fields`` (a DDL string) for each text.

    ``function`` gets one whole text at a time, "" for null, and returns the
    fields' values in order.
    """
    result = T.StructType.fromDDL(fields)
    arrow = to_arrow_type(result)

    def batch(texts: pa.Array) -> pa.Array:
        rows = [function(text.as_py() or "") for text in texts]
        columns = zip(*rows) if rows else [[] for _ in arrow]
        return pa.StructArray.from_arrays(
            [pa.array(values, field.type) for values, field in zip(columns, arrow)], fields=list(arrow))

    return F.arrow_udf(batch, result)


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores before it if ``docs`` has such a column."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


# ASCII letters and digits and all bytes of non-ASCII characters make words;
# letters are lower-cased, everything else separates.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words without punctuation."""
    return (text or "").encode().translate(_WORD_BYTES).split()


class Memo(dict):
    """A bounded memory of computed values.

    When ``limit`` entries are new since the last turnover, the entries used
    since then are kept and the others forgotten, so frequent words stay and
    memory stays bounded. Forgetting only costs time: a missing value is
    computed again.
    """

    def __init__(self, compute: Callable, limit: int = 200_000):
        super().__init__()
        self.compute, self.limit, self.older = compute, limit, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value
