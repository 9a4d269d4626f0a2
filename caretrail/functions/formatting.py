"""Presentation formatting, applied last and only to named columns.

Money and percentages are formatted after every sort and sum, so figures are
never ordered or added as text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def canadian_currency(c: Column | str) -> Column:
    """C$1,234.50 style text."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNotNull(), F.concat(F.lit("C$"), F.format_number(c.cast("double"), 2)))


def canadian_pct(c: Column | str) -> Column:
    """66.7% style text."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNotNull(), F.concat(F.format_number(c.cast("double"), 1), F.lit("%")))


def title_case(name: str) -> str:
    """Column header for display: underscores to spaces, words capitalised."""
    return " ".join(w[:1].upper() + w[1:] for w in name.split("_"))


def format_report(df: DataFrame, money: Sequence[str] = (), percent: Sequence[str] = (),
                  max_rows: int | None = None) -> DataFrame:
    """Display copy of a report: named money and percent columns as text,
    Title Case headers. All rows are kept unless max_rows sets a display cap."""
    cols = []
    for name in df.columns:
        value = F.col(name)
        if name in money:
            value = canadian_currency(value)
        elif name in percent:
            value = canadian_pct(value)
        cols.append(value.alias(title_case(name)))
    out = df.select(*cols)
    return out.limit(max_rows) if max_rows is not None else out


def display_text(name: str, data_type: T.DataType) -> Column:
    """A report's column as text for people.

    Doubles are percentages, decimals dollars or, by their name, hours.
    """
    value = F.col(name)
    if isinstance(data_type, T.DoubleType):
        return F.concat(F.round(value, 1).cast("decimal(38,1)").cast("string"), F.lit("%"))
    if isinstance(data_type, T.DecimalType):
        return F.format_number(value, 1) if "hours" in name.split("_") else F.concat(F.lit("C$"), F.format_number(value, 2))
    if isinstance(data_type, T.IntegralType):
        return F.format_number(value, 0)
    if isinstance(data_type, T.DateType):
        return F.date_format(value, "yyyy-MM-dd")
    if isinstance(data_type, T.BooleanType):
        return F.when(value, "Yes").when(~value, "No")
    return value.cast("string")
