"""Typed loading of older layouts and the camel-cased JSON export."""
import json
import os
import tempfile

from stockyard.operators.enrich import request_documents
from stockyard.operators.tablejobs import load_domain_tables
from stockyard.plans.reports import export_request_documents_json
from stockyard.sources.documents import camel, to_camel_json
from stockyard.sources.tables import Tables
from tests.helpers import ntz, tables


def test_camel_case_rule():
    assert camel("user_name") == "userName"
    assert camel("unit_details") == "unitDetails"
    assert camel("manifest_seq_no") == "manifestSeqNo"
    assert camel("a_1b") == "a_1b" and camel("id") == "id"


def test_request_document_json_keeps_nulls_and_empty_lists(spark):
    t = tables(
        spark,
        users=[{"id": 1, "email": "a@x", "name": "A", "role": "user", "department": None}],
        equipment=[{"id": 9, "code": "E9", "name": "Lift"}],
        equipment_units=[{"id": 92, "equipment_id": 9, "unit_no": 2, "unit_code": "U2", "status": "booked"},
                         {"id": 91, "equipment_id": 9, "unit_no": 1, "unit_code": None, "status": "booked"}],
        user_requests=[{"id": 100, "user_id": 1, "type": "equipment", "purpose": "p", "status": "in_use",
                        "created_at": ntz("2024-01-01 08:00")},
                       {"id": 101, "user_id": 2, "type": "supply", "purpose": "q", "status": "pending",
                        "created_at": ntz("2024-01-02 08:00")}],
        user_request_items=[{"id": 5, "request_id": 100, "item_type": "equipment", "equipment_id": 9,
                             "unit_ids": [92, 91, 92, 77], "created_at": ntz("2024-01-01 09:00")},
                            {"id": 5, "request_id": 100, "item_type": "equipment", "equipment_id": 9,
                             "unit_ids": [92, 91, 92, 77], "created_at": ntz("2024-01-01 09:00")}])
    docs = {r.request_id: json.loads(r.document) for r in to_camel_json(request_documents(t), "id", "request_id").collect()}
    d = docs[100]
    assert d["userName"] == "A" and d["userDepartment"] is None and "rejectedReason" in d
    assert d["createdAt"].startswith("2024-01-01T08:00:00")
    [item] = d["items"]
    assert item["equipmentName"] == "Lift" and item["stockName"] is None
    assert [u["unitNo"] for u in item["unitDetails"]] == [1, 2] and item["unitDetails"][0]["unitCode"] is None
    assert docs[101]["items"] == [] and docs[101]["userName"] is None


def test_older_layouts_conform_and_counts_match_written(spark, data_root):
    src = tempfile.mkdtemp(prefix="stockyard-old-layout-")
    # An older users file without avatar_url and is_active; no access_log at all.
    full = Tables(spark, f"{data_root}/sf0.001")
    full.users.drop("avatar_url", "is_active").write.parquet(os.path.join(src, "users.parquet"))
    for name in ["equipment", "command_log"]:
        full[name].write.parquet(os.path.join(src, f"{name}.parquet"))
    out = tempfile.mkdtemp(prefix="stockyard-typed-")
    counts = {r.table_name: r.row_count for r in load_domain_tables(spark, src, out).collect()}
    assert counts["users"] == full.users.count() and counts["access_log"] == 0
    typed = spark.read.parquet(os.path.join(out, "users.parquet"))
    assert "avatar_url" in typed.columns and typed.filter("avatar_url is not null").count() == 0
    assert len(counts) == 12


def test_growing_tables_are_not_broadcast_for_jobs_with_several_outputs(spark, tmp_path, capsys):
    spark.createDataFrame([(1, "visit")], "id long, purpose string").write.parquet(f"{tmp_path}/user_requests.parquet")
    t = Tables(spark, str(tmp_path), write_commands_once=True)
    ids = spark.createDataFrame([(1,)], "id long")
    ids.join(t.user_requests.filter("purpose = 'visit'").select("id", "purpose"), "id").explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_export_returns_the_documents_it_wrote(spark, tmp_path):
    # The returned rows come from the written files, so the documents are built once.
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    t = tables(spark, user_requests=[{"id": 100, "user_id": 1, "purpose": "two\nlines"}, {"id": 101, "user_id": 2}],
               user_request_items=[{"id": 7, "request_id": 100, "item_type": "equipment", "unit_ids": [5]}],
               equipment_units=[{"id": 5, "unit_no": 1}])
    for name in ["users", "equipment", "equipment_units", "stock_items", "user_requests", "user_request_items"]:
        t[name].write.parquet(f"{source}/{name}.parquet")
    exported = export_request_documents_json(spark, source, out)
    assert all(f.startswith(f"file://{out}/") for f in exported.inputFiles()) and exported.inputFiles()
    documents = {r.request_id: json.loads(r.document) for r in exported.collect()}
    assert documents[100]["purpose"] == "two\nlines" and documents[101]["items"] == []
    assert [u["id"] for u in documents[100]["items"][0]["unitDetails"]] == [5]
