"""Date handling for raw extracts, whose dates arrive as strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only an exact ISO calendar date counts: four digits, dash, two digits, dash,
# two digits, no surrounding spaces, and a day that exists.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(c: Column | str) -> Column:
    """Parse a yyyy-MM-dd string to a date; anything else becomes NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def strict_date_sql(expr: str) -> str:
    """SQL text of strict_date over a SQL expression."""
    return (f"CASE WHEN {expr} RLIKE '{ISO_DATE_PATTERN}' "
            f"THEN try_to_date({expr}, 'yyyy-MM-dd') END")


def date_key_sql(expr: str) -> str:
    """SQL text of date_key over a SQL date expression."""
    return f"CAST(year({expr}) * 10000 + month({expr}) * 100 + dayofmonth({expr}) AS INT)"


def is_unparsable_date(c: Column | str) -> Column:
    """True for a stored string that is not an exact calendar date."""
    c = _col(c)
    return c.isNotNull() & strict_date(c).isNull()


def date_key(d: Column | str) -> Column:
    """Integer yyyyMMdd key of a date, NULL for a NULL date."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_label(d: Column | str) -> Column:
    """yyyy-MM label of a date."""
    return F.date_format(_col(d), "yyyy-MM")


def week_start(d: Column | str) -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", _col(d)).cast("date")
