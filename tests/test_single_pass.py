"""Reports read the sales lines once and deal them out once, whatever their size."""

import pytest

from chairside.plans import reports
from chairside.plans.tables import ExportTables
from tests.small_exports import write_exports


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_exports(spark, str(tmp_path_factory.mktemp("exports") / "root"))


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_sales_lines_are_dealt_out_once(spark, root):
    steps = plan(ExportTables(spark, root).sales_lines)
    assert steps.count("FileScan") == 1 and steps.count("Exchange") == 1


@pytest.mark.parametrize("report", [reports.first_visits, reports.return_flag, reports.cohort_curves, reports.seasonality, reports.stylist_retention])
def test_reports_on_visits_read_the_exports_once(spark, root, report):
    steps = plan(report(spark, root))
    assert steps.count("FileScan") == 1 and "tip" not in steps.split("ReadSchema")[-1]


def test_ranked_revenues_are_not_worked_out_again(spark, root):
    assert "FileScan" not in plan(reports.revenue_concentration(spark, root))
