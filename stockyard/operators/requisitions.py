"""Stock requisitions from documents that list what is needed."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.operators.result import JobResult
from stockyard.operators.stock import _new_id
from stockyard.sources.tables import Tables


def create_requisitions(documents: DataFrame, t: Tables) -> JobResult:
    """Turn ``documents`` into pending requisitions, each with one line per item.

    A document has document_id, user_id, notes, created_at and items, an array of
    (stock_item_id, quantity); a missing quantity means one. A document that names an
    unknown user or stock item is rejected as a whole. The report has one row per line, and
    one without a position for a document without items. Stock balances stay as they are.
    """
    lines = documents.select("document_id", "user_id", "notes", "created_at", F.posexplode_outer("items").alias("pos", "item")).select(
        "document_id", "user_id", "notes", "created_at", (F.col("pos") + 1).cast("int").alias("position"),
        F.col("item.stock_item_id").cast("bigint").alias("stock_item_id"),
        F.when(F.col("pos").isNotNull(), F.coalesce(F.col("item.quantity").cast("int"), F.lit(1))).alias("quantity"))
    unknown = lambda df, key, table, reason: (df.filter(F.col(key).isNotNull()).join(table.select(F.col("id").alias(key)), key, "left_anti")
                                              .select("document_id", F.lit(reason).alias("reason")))
    rejects = (unknown(documents, "user_id", t.users, "unknown_user").unionByName(unknown(lines, "stock_item_id", t.stock_items, "unknown_stock_item"))
               .groupBy("document_id").agg(F.max("reason").alias("reason")))
    report = lines.join(rejects, "document_id", "left_anti").select(
        "document_id", "position", "user_id", "notes", F.lit("pending").alias("status"), "created_at", "stock_item_id", "quantity")
    number = _new_id(F.lit("requisition_document"), "document_id").cast("string")
    headers = report.filter(F.coalesce("position", F.lit(1)) == 1).select(
        number.alias("id"), "user_id", F.lit(None).cast("bigint").alias("request_id"), "status", "notes", "created_at")
    items = report.filter(F.col("position").isNotNull()).select(
        _new_id(F.lit("requisition_document_item"), "document_id", "position").cast("string").alias("id"), number.alias("requisition_id"),
        F.lit(None).cast("bigint").alias("line_id"), "stock_item_id", "quantity", "created_at")
    return JobResult(report, appends={"requisitions": headers, "requisition_items": items}, rejects=rejects)
