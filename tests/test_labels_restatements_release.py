"""Label repair, restated months and the release for study, against plain Python. All names and secrets are made up."""

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from caretrail.operators import labels, release, restatements, risk, star
from caretrail.plans import catalog
from caretrail.sources.raw import read_raw_table
from tests.conftest import data_dir
from tests.helpers import claim, client, raw_frame, visit


def _plain_repairs(values, fixed=None):
    def tidy(v):
        return re.sub(r"\s+", " ", v).strip()
    counts = Counter(v for v in values if v is not None)
    spellings = defaultdict(Counter)
    for value, n in counts.items():
        spellings[tidy(value).lower()][tidy(value)] += n
    standard = {v.lower(): v for v in fixed} if fixed else {
        folded: min(found, key=lambda s: (-found[s], s)) for folded, found in spellings.items()}
    return {(v, standard.get(tidy(v).lower()), n) for v, n in counts.items() if standard.get(tidy(v).lower()) != v}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_label_repairs_match_plain_python(spark, scale):
    tables = {t: read_raw_table(spark, data_dir(scale), t) for t in star.STAR_SOURCES.values()}
    found = defaultdict(set)
    for r in labels.label_repairs(tables).collect():
        found[r["table_name"], r["column_name"]].add((r["raw_value"], r["standard_value"], r["row_count"]))
    for table, column in [*labels.FIXED_LABELS, *labels.OPEN_LABELS]:
        values = [r[0] for r in tables[table].select(column).collect()]
        assert found[table, column] == _plain_repairs(values, labels.FIXED_LABELS.get((table, column))), (table, column)


def test_repaired_tables_need_no_further_repair(spark):
    rows = [claim(i, claim_status=s) for i, s in enumerate(
        ["Approved", " approved", "PENDING  review", "Denied", None, "", "Approved"])]
    clients = [client(i, city=c) for i, c in enumerate(["Québec", "québec", "Quebec", " Québec ", "ottawa", "Ottawa"])]
    tables = {"claims": raw_frame(spark, "claims", rows), "care_clients": raw_frame(spark, "care_clients", clients)}
    repairs = labels.label_repairs(tables)
    fixed = {name: labels.with_repairs(name, t, repairs) for name, t in tables.items()}
    assert [r[0] for r in fixed["claims"].orderBy("claim_id").select("claim_status").collect()] == [
        "Approved", "Approved", "Pending Review", "Denied", None, "", "Approved"]
    assert [r[0] for r in fixed["care_clients"].orderBy("client_id").select("city").collect()] == [
        "Québec", "Québec", "Quebec", "Québec", "Ottawa", "Ottawa"]
    for name, t in tables.items():
        assert fixed[name].schema == t.schema
    assert {(r["raw_value"], r["standard_value"]) for r in labels.label_repairs(fixed).collect()} == {("Denied", None), ("", None)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_restatements_match_a_merge_per_month(spark, scale):
    raw = read_raw_table(spark, data_dir(scale), "claims")
    found = {(r["known_month"], r["claim_month"]): tuple(r)[2:] for r in restatements.period_restatements(raw).collect()}
    months = sorted({known for known, _ in found})
    before = {}
    for known in months:
        end = (dt.datetime.fromisoformat(f"{known}-01") + dt.timedelta(days=32)).replace(day=1)
        merged = star.claim_batch(raw.where(F.col("extracted_at") < F.lit(f"{end} UTC").cast("timestamp")))
        totals = {r["month"]: (r["n"], r["dollars"], r["approved"] or 0) for r in merged.groupBy(
            F.date_format("claim_date", "yyyy-MM").alias("month")).agg(
            F.count("*").alias("n"), F.sum("claim_amount").alias("dollars"),
            F.sum(F.when(F.col("claim_status") == "Approved", F.col("claim_amount"))).alias("approved")).collect()}
        expected = {m: (*t, t[2] - before.get(m, (0, 0, 0))[2]) for m in before.keys() | totals.keys()
                    for t in [totals.get(m, (0, 0, 0))]}
        assert {m: v for (k, m), v in found.items() if k == known} == expected
        before = expected


def test_claim_that_moves_leaves_an_empty_month(spark):
    raw = raw_frame(spark, "claims", [
        claim(1, extracted_at=dt.datetime(2024, 1, 31, 23)), claim(1, claim_date="2024-02-01", extracted_at=dt.datetime(2024, 3, 5))])
    rows = restatements.period_restatements(raw).orderBy("claim_month", "known_month").collect()
    assert [(r[0], r[1], r[2], float(r[4]), float(r[5])) for r in rows] == [
        ("2024-01", "2024-01", 1, 100, 100), ("2024-01", "2024-02", 1, 100, 0), ("2024-01", "2024-03", 0, 0, -100),
        ("2024-02", "2024-03", 1, 100, 100)]


def _people(spark, cities):
    return star.client_batch(raw_frame(spark, "care_clients", [client(i, city=c, intake_date=d) for i, (c, d) in enumerate(cities)]))


def test_release_hides_what_few_clients_share(spark):
    cities = ([("Toronto", "2023-05-01")] * 3 + [("Ottawa", "2023-06-01")] * 2 + [(None, "2023-06-01")]
              + [("Toronto", "2020-01-01"), ("Guelph", None), ("Guelph", "2019-01-01")])
    visits = star.visit_batch(raw_frame(spark, "service_visits", [
        visit(i * 10 + n, client_id=f"CL{i:05d}", worker_id="CL00001", service_date=f"2024-01-0{1 + n * 3}")
        for i in range(len(cities) + 1) for n in range(2)]))
    out = release.deidentified_release(visits, _people(spark, cities), "made-up secret", k=3).collect()
    assert len(out) == 2 * len(cities) and {r["day_number"] for r in out} == {0, 3}
    told = Counter((r["city"], r["service_program"], r["intake_year"]) for r in out)
    assert told == {("Toronto", "Home Care", 2023): 6, (None, "Home Care", 2023): 6, (None, None, None): 6}
    assert len({r["client_key"] for r in out}) == len(cities) and len({r["worker_key"] for r in out}) == 1
    # A worker and a client of one id have different keys, and so has another secret.
    assert not {r["worker_key"] for r in out} & {r["client_key"] for r in out}
    other = release.deidentified_release(visits, _people(spark, cities), "another made-up secret", k=3)
    assert not {r["client_key"] for r in other.collect()} & {r["client_key"] for r in out}
    assert "made-up" not in other._jdf.queryExecution().toString()
    # Two clients left over are too few to be told of at all.
    fewer = release.deidentified_release(visits, _people(spark, cities[:-1]), "made-up secret", k=3)
    assert fewer.count() == 12


def test_contributions_add_up_to_the_score(spark):
    folder = data_dir("sf0.01")
    rows = catalog.risk_score_explanations(spark, folder).collect()
    scores = {r["claim_id"]: r["risk_score"] for r in catalog.risk_scores(spark, folder).collect()}
    matrix = catalog.model_matrix(spark, folder)
    values = {r["claim_id"]: r for r in matrix.collect()}
    train = {r[0] for r in risk.stratified_split(matrix).where("split = 'train'").select("claim_id").collect()}
    by_claim, by_value, in_training = defaultdict(list), defaultdict(set), defaultdict(list)
    for r in rows:
        by_claim[r["claim_id"]].append(r)
        by_value[r["feature"], values[r["claim_id"]][r["feature"]]].add(r["contribution"])
        if r["claim_id"] in train:
            in_training[r["feature"]].append(r["contribution"])
    assert by_claim.keys() == scores.keys() == values.keys() and len({r["baseline"] for r in rows}) == 1
    for claim_id, parts in by_claim.items():
        log_odds = parts[0]["log_odds"]
        assert abs(1 / (1 + math.exp(-log_odds)) - scores[claim_id]) < 0.000051
        assert abs(parts[0]["baseline"] + sum(p["contribution"] for p in parts) - log_odds) < 1e-6
        ranked = sorted(parts, key=lambda p: (-p["contribution"], p["feature"]))
        assert [p["position"] for p in ranked] == list(range(1, 9))
    assert all(len(found) == 1 for found in by_value.values())
    assert len(in_training) == 8 and all(abs(sum(v) / len(v)) < 1e-6 for v in in_training.values())
