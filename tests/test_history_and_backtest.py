import datetime as dt
import random

from caretrail.operators.history import member_versions
from caretrail.plans.model import auc_by_month, backtest
from caretrail.sources.store import TableStore
from tests.helpers import T0, client, raw_frame


def test_each_change_opens_a_version(spark):
    def at(day, **values):
        return client(1, extracted_at=T0 + dt.timedelta(days=day), **values)

    rows = [at(0), at(0), at(1), at(2, city="Ottawa", active_flag=None), at(3), at(4, intake_date="N/A"),
            at(5, intake_date="soon"), at(6, client_name=None, city="Hull")]
    got = member_versions("dim_client", raw_frame(spark, "care_clients", rows)).orderBy("version").collect()
    assert [(r["version"], r["city"], r["changed_columns"]) for r in got] == [
        (1, "Toronto", []), (2, "Ottawa", ["city"]), (3, "Toronto", ["city"]), (4, "Toronto", ["intake_date"])]
    assert [r["is_current"] for r in got] == [False, False, False, True]
    assert [r["valid_to"] for r in got[:-1]] == [r["valid_from"] for r in got[1:]]


def test_auc_equals_the_share_of_ordered_pairs(spark):
    rng = random.Random(3)
    rows = [(m, int(rng.random() < 0.3), rng.choice([0.1, 0.10001, 0.5, 1.0, rng.random()]))
            for m in ("2024-10", "2024-11") for _ in range(200)] + [("2024-12", 1, 0.4)]
    got = {r["month"]: r["roc_auc"] for r in auc_by_month(
        spark.createDataFrame(rows, "month string, label int, p1 double")).collect()}
    for month in ("2024-10", "2024-11"):
        pos = [p for m, label, p in rows if m == month and label]
        neg = [p for m, label, p in rows if m == month and not label]
        pairs = [(a > b) + (a == b) / 2 for a in pos for b in neg]
        assert abs(got[month] - sum(pairs) / len(pairs)) < 1e-12
    assert got["2024-12"] is None


def _matrix(spark, rows):
    return spark.createDataFrame([
        (f"K{i}", float(x), 1.0, 0.0, 0.0, 0.0, 1.0, "Federal", "Respite", label, day)
        for i, (x, label, day) in enumerate(rows)], (
            "claim_id string, log_claim_amount double, claim_amount_per_hour double, hours_variance_pct double, "
            "has_late_submission double, has_duplicate_flag double, doc_delay_days double, funding_type string, "
            "service_type string, label int, claim_date date"))


def test_backtest_scores_later_months_only_and_ignores_their_labels(spark, scratch):
    early = [(i % 10, int(i % 10 > 6), dt.date(2024, 9, 1 + i % 30)) for i in range(60)]
    means = []
    for n, flip in enumerate((0, 1)):
        late = [(i, int(i > 6) ^ flip, dt.date(2024, 10 + i % 2, 5)) for i in range(10)]
        found = backtest(_matrix(spark, early + late), "2024-09-30", TableStore(spark, f"{scratch}/{n}"),
                         f"{scratch}/{n}/model").orderBy("month").collect()
        assert [(r["month"], r["scored_claims"]) for r in found] == [("2024-10", 5), ("2024-11", 5)]
        assert all(r["tp"] + r["fn"] == r["positive_claims"] for r in found)
        assert [r["roc_auc"] for r in found] == [float(not flip)] * 2
        means.append([round(r["mean_score"], 6) for r in found])
    assert means[0] == means[1]


def test_backtest_without_enough_to_learn_from_has_no_rows(spark, scratch):
    rows = [(i, 0, dt.date(2024, 9, 1)) for i in range(20)] + [(1, 1, dt.date(2024, 10, 1))]
    assert backtest(_matrix(spark, rows), "2024-09-30", TableStore(spark, scratch), f"{scratch}/model").count() == 0
