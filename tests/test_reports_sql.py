"""Report and table jobs agree with their plain-SQL statements on DuckDB."""
import pytest

from stockyard.plans import jobs, reports
from stockyard.plans import sql as report_sql
from tests.compare import assert_same_rows, duck_connection


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", report_sql.names())
def test_report_matches_sql(spark, data_root, dataset, name):
    path = f"{data_root}/{dataset}"
    con = duck_connection(path)
    df = getattr(reports, name, None) or getattr(jobs, name)
    df = df(spark, path)
    assert_same_rows(df, con, report_sql.load(name))


@pytest.mark.parametrize("name", ["assign_manifest_numbers", "assign_backload_numbers", "progress_maintenance",
                                  "receive_requests", "advance_requests", "overbooked_days"])
def test_results_do_not_depend_on_session_time_zone(spark, data_root, name):
    path = f"{data_root}/sf0.01"
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = getattr(reports, name, None) or getattr(jobs, name)
        assert_same_rows(df(spark, path), duck_connection(path), report_sql.load(name))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
