from caretrail.functions.formatting import format_report, title_case
from caretrail.plans.views import VIEW_NAMES, register_views
from tests.conftest import data_dir


def test_format_report_formats_named_columns_only(spark):
    df = spark.createDataFrame([(1234.5, 66.66, 3.0)], "total_dollars double, approval_rate double, hours double")
    row = format_report(df, money=["total_dollars"], percent=["approval_rate"]).first().asDict()
    assert row == {"Total Dollars": "C$1,234.50", "Approval Rate": "66.7%", "Hours": 3.0}
    assert title_case("open_exception_exposure") == "Open Exception Exposure"


def test_views_are_queryable_with_sql(spark):
    names = register_views(spark, data_dir("sf0.001"))
    assert names == VIEW_NAMES
    assert spark.sql("SELECT count(*) FROM vw_monthly_operations").first()[0] == 12
    assert spark.sql("SELECT count(*) FROM vw_funding_utilization").first()[0] >= \
        spark.sql("SELECT count(*) FROM vw_at_risk_funding").first()[0]
