import datetime as dt

from pyspark.sql import functions as F

from caretrail.functions import date_key, round_ratio, strict_date, week_start
from caretrail.functions.shaping import parse_spec


def test_strict_date_accepts_only_exact_calendar_dates(spark):
    values = ["2024-02-29", "2024-02-30", " 2024-01-01", "2024-1-05", "", "N/A", "15/03/2024", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(strict_date("s")).collect()]
    assert got == [dt.date(2024, 2, 29)] + [None] * 7


def test_round_ratio_rounds_half_away_from_zero_exactly(spark):
    rows = [(6665, 10000), (1, 3), (2, 3), (-1, 8), (1, -8), (5, 0), (None, 2)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"), 1, 100)).collect()]
    assert got == [66.7, 33.3, 66.7, -12.5, -12.5, None, None]


def test_round_ratio_on_decimals(spark):
    df = spark.createDataFrame([("100.00", "600.00"), ("0.05", "1.00")], "n string, d string")
    df = df.select(F.col("n").cast("decimal(10,2)").alias("n"), F.col("d").cast("decimal(10,2)").alias("d"))
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"), 1, 100)).collect()]
    assert got == [16.7, 5.0]


def test_week_start_is_monday_and_date_key(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 7),), (dt.date(2024, 1, 8),)], "d date")
    got = df.select(week_start("d").alias("w"), date_key("d").alias("k")).collect()
    assert [r["w"] for r in got] == [dt.date(2024, 1, 1), dt.date(2024, 1, 8)]
    assert [r["k"] for r in got] == [20240107, 20240108]


def test_parse_spec_handles_nested_types():
    assert parse_spec("a string, b decimal(10,2), c array<string>") == [
        ("a", "string"), ("b", "decimal(10,2)"), ("c", "array<string>")]
