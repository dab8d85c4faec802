"""JSON records into typed table rows, and partitioned reads from a database."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stockyard.operators.result import JobResult
from stockyard.schemas import ALL_TABLES

# Columns that hold free-form JSON; nested values there are kept as JSON text.
JSON_COLUMNS = {"specifications", "images", "documents", "return_notes"}
# Optional text fields of requests where a blank value means "not given".
BLANK_AS_NULL = {"user_requests": ["project_name", "purpose", "rejected_reason"]}


def ingest_json(records: DataFrame, table: str, column: str = "json") -> DataFrame:
    """Typed rows of ``table`` from JSON object text in ``column``.

    Only the table's fields are kept; a nested value in a JSON column stays JSON
    text; blank optional request fields become NULL. Rows whose text is not a JSON
    object come back with every field NULL and ``_corrupt`` true, for quarantine.
    """
    schema = ALL_TABLES[table]
    parsed = records.select(F.from_json(F.col(column), schema, {"mode": "PERMISSIVE"}).alias("r"),
                            (~F.col(column).rlike(r"^\s*\{") | F.try_parse_json(F.col(column)).isNull()).alias("_corrupt"))
    cols = []
    for f in schema.fields:
        c = F.col(f"r.{f.name}")
        if f.name in BLANK_AS_NULL.get(table, []) and isinstance(f.dataType, StringType):
            c = F.when(F.trim(c) != "", c)
        cols.append(c.alias(f.name))
    return parsed.select(*cols, "_corrupt")


# Fields that a delivery of new stock items may set.
STOCK_FIELDS = ["name", "code", "category", "unit", "quantity", "min_quantity", "max_quantity", "location",
                "description", "image_url", "brand", "document_url"]


def import_stock_items(records: DataFrame) -> JobResult:
    """Load new stock items from ``records`` (record_id, text), each one JSON object.

    Only STOCK_FIELDS are taken, as delivered. A text that is no JSON object is set aside as
    'bad_json'; of intact records with the same code the one with the smallest id is loaded
    and the others are 'code_taken'. The report has one row per record, the table
    ``stock_items`` the loaded rows, and the rejects keep their text for repair.
    """
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ALL_TABLES["stock_items"].fields if f.name in STOCK_FIELDS)
    intact = F.coalesce(F.schema_of_variant(F.try_parse_json("text")).startswith("OBJECT"), F.lit(False))
    parsed = records.select("record_id", "text", F.when(intact, F.from_json("text", schema)).alias("r"))
    holders = parsed.filter(F.col("r.code").isNotNull()).groupBy(F.col("r.code").alias("code")).agg(F.min("record_id").alias("holder"))
    judged = parsed.withColumn("code", F.col("r.code")).join(holders, "code", "left").withColumn(
        "reason", F.when(F.col("r").isNull(), "bad_json").when(F.col("holder") < F.col("record_id"), "code_taken"))
    ok = F.col("reason").isNull()
    report = judged.select("record_id", "reason", *(F.when(ok, F.col(f"r.{c}")).alias(c) for c in STOCK_FIELDS))
    return JobResult(report, tables={"stock_items": judged.filter(ok).select("r.*").select(STOCK_FIELDS)},
                     rejects=judged.filter(~ok).select("record_id", "text", "reason"))


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str, lower: int, upper: int,
                    partitions: int, properties: dict | None = None) -> DataFrame:
    """A table read over JDBC in ``partitions`` parallel range scans of ``partition_column``.

    The result is conformed to the declared schema, so it feeds the same jobs as
    the Parquet tables. The JDBC driver must be on the cluster's class path.
    """
    from stockyard.sources.tables import conform
    df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                         numPartitions=partitions, properties=properties or {})
    return conform(df, ALL_TABLES[table])
