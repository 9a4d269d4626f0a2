"""CSV extracts: values come back as they were; bad records are set aside."""

import csv
import os
from decimal import Decimal

import pytest

from caretrail.schemas import RAW_TABLES, raw_columns
from caretrail.sources.csv_extracts import load_csv_extracts, read_csv_extract
from caretrail.sources.raw import MissingExtracts, RawSchemaMismatch
from caretrail.sources.store import TableStore


def _write(folder, table, header, rows):
    with open(os.path.join(folder, f"{table}.csv"), "w", newline="", encoding="utf-8") as out:
        csv.writer(out, lineterminator="\n").writerows([header, *rows])


# Made-up texts that are hard on a CSV reader.
ODD_TEXTS = ['a,b', 'say "no"', 'back\\slash', 'C:\\"x"\\', ' padded ', 'two\nlines', 'dos\r\nline', 'Zoë 漢字', 'N/A', '"', '\\']


def test_values_survive_in_any_column_order(spark, scratch):
    header = list(reversed(raw_columns("claims")))
    rows = [["2024-06-01T12:00:00.123456Z", "True", "false", text, "Approved", "12345678.90", "2024-01-01",
             "F1", "C1", "V1", f"K{i}"] for i, text in enumerate(ODD_TEXTS)]
    _write(scratch, "claims", header, rows + [rows[0]])
    good, bad = read_csv_extract(spark, f"{scratch}/claims.csv", "claims")
    got = sorted(good.collect(), key=lambda r: int(r["claim_id"][1:]))
    assert good.columns == raw_columns("claims") and bad.count() == 0
    assert [r["rejection_reason"] for r in got] == [ODD_TEXTS[0], *ODD_TEXTS]
    assert {(r["claim_amount"], r["submitted_late_flag"], r["duplicate_candidate_flag"]) for r in got} == {
        (Decimal("12345678.90"), False, True)}
    assert good.selectExpr("date_format(extracted_at, 'yyyy-MM-dd HH:mm:ss.SSSSSS') t").first()["t"].endswith("00.123456")


def test_records_that_do_not_fit_are_set_aside(spark, scratch):
    base = {"funder_name": "A", "funding_type": "", "claim_limit": "10", "documentation_sla_days": "3.0",
            "extracted_at": "2024-06-01 12:00:00"}
    changes = [{}, {"claim_limit": "10.005"}, {"claim_limit": "many"}, {"documentation_sla_days": "3.5"},
               {"extracted_at": "yesterday"}, {"documentation_sla_days": ""}]
    header = raw_columns("funders")
    rows = [[{**base, "funder_id": f"F{i}", **change}[c] for c in header] for i, change in enumerate(changes)]
    _write(scratch, "funders", header, rows + [["short", "row"], [*rows[0], "extra"]])
    good, bad = read_csv_extract(spark, f"{scratch}/funders.csv", "funders")
    assert {r["funder_id"]: (r["documentation_sla_days"], r["funding_type"]) for r in good.collect()} == {
        "F0": (3, None), "F5": (None, None)}
    records = [r["record"] for r in bad.collect()]
    assert len(records) == 6 and any("yesterday" in r for r in records) and any("extra" in r for r in records)


def test_missing_extracts_and_columns_are_named(spark, scratch):
    _write(scratch, "funders", ["funder_id"], [["F1"]])
    with pytest.raises(RawSchemaMismatch, match="claim_limit"):
        read_csv_extract(spark, f"{scratch}/funders.csv", "funders")
    with pytest.raises(MissingExtracts) as error:
        load_csv_extracts(spark, scratch, TableStore(spark, f"{scratch}/store"))
    assert all(t in str(error.value) for t in RAW_TABLES if t != "funders")


def test_a_second_load_replaces_the_first(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    for ids in (["1", "2"], ["3"]):
        for table in RAW_TABLES:
            header = raw_columns(table)
            _write(scratch, table, header, [[i if c == header[0] else "" for c in header] for i in ids])
        load_csv_extracts(spark, scratch, store)
    assert {t: [r[0] for r in store.read(t).collect()] for t in RAW_TABLES} == dict.fromkeys(RAW_TABLES, ["3"])
    assert store.read("set_aside").count() == 0
