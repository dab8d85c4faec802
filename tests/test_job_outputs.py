"""Table jobs write what they change, and odd input gives defined results."""
import datetime as dt
import json

import pytest
from pyspark.errors import AnalysisException

from stockyard.operators import reports, requests, stock
from stockyard.plans import jobs
from stockyard.schemas import ALL_TABLES
from stockyard.sources.tables import Tables, conform

UTC = dt.timezone.utc


def table(spark, name, rows):
    """Rows given as dicts; other columns are null."""
    schema = ALL_TABLES[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def command(i, action, payload, **more):
    return {"command_id": f"c{i}", "seq": i, "ts": dt.datetime(2024, 1, i, tzinfo=UTC), "action": action, "payload": json.dumps(payload), **more}


def test_a_job_writes_its_tables_and_leaves_other_rows_alone(spark, data_root, monkeypatch):
    written = {}
    plain = jobs.scratch_path
    monkeypatch.setattr(jobs, "scratch_path", lambda s, name: written.setdefault("at", plain(s, name)))
    path = f"{data_root}/sf0.001"
    report = jobs.add_stock(spark, path)
    changed = {r.stock_item_id for r in report.collect()}
    before = {r.id: r for r in Tables(spark, path).stock_items.collect()}
    after = {r.id: r for r in spark.read.parquet(f"{written['at']}/stock_items.parquet").collect()}
    assert changed and before.keys() == after.keys()
    assert all(before[i] == after[i] for i in before if i not in changed)
    assert spark.read.parquet(f"{written['at']}/append_stock_additions.parquet").count() > 0


@pytest.mark.parametrize("job", ["cancel_requests", "delete_requests", "fulfill_equipment", "receive_requests", "complete_requests", "create_direct_manifests"])
def test_tables_written_from_stored_commands_equal_those_from_the_log(spark, data_root, monkeypatch, job):
    written = {}
    plain = jobs.scratch_path
    monkeypatch.setattr(jobs, "scratch_path", lambda s, name: written.setdefault("at", plain(s, name)))
    path = f"{data_root}/sf0.001"
    getattr(jobs, job)(spark, path)
    result = getattr(requests, job)(Tables(spark, path))
    expected = {"report": result.report, **result.tables, **{f"append_{k}": v for k, v in result.appends.items()}}
    rows = lambda df: sorted(map(str, df.collect()))
    for name, frame in expected.items():
        assert rows(spark.read.schema(frame.schema).parquet(f"{written['at']}/{name}.parquet")) == rows(frame), name
    assert any(rows(frame) != rows(Tables(spark, path)[name]) for name, frame in result.tables.items())


def test_a_backslash_is_an_ordinary_character_in_searches(spark):
    t = Tables(spark, None).replace(stock_items=table(spark, "stock_items", [{"id": 1, "name": "a\\b"}, {"id": 2, "name": "ab"}]))
    assert [r.id for r in reports.search_stock(t, "a\\b").collect()] == [1]


def test_each_supply_draw_has_its_own_requisition(spark):
    draw = {"fulfillments": [{"item_id": 7, "fulfilled_quantity": 2}]}
    t = Tables(spark, None).replace(
        stock_items=table(spark, "stock_items", [{"id": 3, "quantity": 9}]), user_requests=table(spark, "user_requests", [{"id": 5, "user_id": 42}]),
        user_request_items=table(spark, "user_request_items", [{"id": 7, "request_id": 5, "item_type": "supply", "stock_item_id": 3, "quantity": 4}]),
        command_log=table(spark, "command_log", [command(1, "fulfill", draw, request_id=5), command(2, "fulfill", draw, request_id=5)]))
    rows = stock.fulfill_supplies(t).appends["requisitions"].collect()
    assert len({r.id for r in rows}) == 2 and {str(r.user_id) for r in rows} == {"42"}


def test_a_missing_table_is_an_error(spark, tmp_path):
    with pytest.raises(AnalysisException):
        Tables(spark, str(tmp_path)).users.count()
    assert Tables(spark, str(tmp_path)).settings.count() == 0
