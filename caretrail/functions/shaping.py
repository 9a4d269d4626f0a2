"""Output shaping: every query ends with a declared column list and types."""

from __future__ import annotations

from pyspark.sql import DataFrame


def parse_spec(spec: str) -> list[tuple[str, str]]:
    """Parse 'a string, b decimal(10,2)' into [(name, type), ...]."""
    out: list[tuple[str, str]] = []
    depth = 0
    current = ""
    for ch in spec:
        if ch == "(" or ch == "<":
            depth += 1
        elif ch == ")" or ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            out.append(current.strip())
            current = ""
        else:
            current += ch
    if current.strip():
        out.append(current.strip())
    pairs = []
    for item in out:
        name, dtype = item.split(None, 1)
        pairs.append((name, dtype))
    return pairs


def conform(df: DataFrame, spec: str) -> DataFrame:
    """Select the spec's columns in order, cast to the spec's types.

    Written as one SQL projection so that it costs a single call into the JVM.
    """
    return df.selectExpr(*[f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in parse_spec(spec)])


def _sql_literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return repr(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def literal_rows(spark, rows: list[tuple], spec: str) -> DataFrame:
    """A small constant table built in one SQL expression (no Python-side data transfer)."""
    fields = parse_spec(spec)
    if not rows:
        return spark.range(0).selectExpr(*[f"CAST(NULL AS {t}) AS `{n}`" for n, t in fields])
    structs = ", ".join(
        "named_struct(" + ", ".join(f"'{n}', CAST({_sql_literal(v)} AS {t})" for (n, t), v in zip(fields, row)) + ")"
        for row in rows)
    return spark.range(1).selectExpr(f"inline(array({structs}))")
