"""JSON export of nested documents with camel-cased keys and nulls kept."""
from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

_SNAKE = re.compile(r"_([a-z])")


def camel(name: str) -> str:
    """Replace each underscore followed by a lower-case letter with that letter upper-cased."""
    return _SNAKE.sub(lambda m: m.group(1).upper(), name)


def camel_type(dt: DataType) -> DataType:
    """The same type with every struct field name camel-cased, at every depth."""
    if isinstance(dt, StructType):
        return StructType([StructField(camel(f.name), camel_type(f.dataType), f.nullable) for f in dt.fields])
    if isinstance(dt, ArrayType):
        return ArrayType(camel_type(dt.elementType), dt.containsNull)
    if isinstance(dt, MapType):
        return MapType(dt.keyType, camel_type(dt.valueType), dt.valueContainsNull)
    return dt


JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}


def to_camel_json(df: DataFrame, key: str, key_alias: str) -> DataFrame:
    """(key_alias, document): each row as one JSON object with camel-cased keys.

    Renaming is a cast of the row struct to the renamed struct type (fields keep
    their positions), so it runs as one JVM expression per row.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    renamed = row.cast(camel_type(df.select(row.alias("r")).schema["r"].dataType))
    return df.select(F.col(key).alias(key_alias), F.to_json(renamed, JSON_OPTIONS).alias("document"))


def write_json_lines(df: DataFrame, out_dir: str) -> None:
    """Write one JSON document per line (the ``document`` column as text, compressed with gzip)."""
    df.select("document").write.mode("errorifexists").text(out_dir, compression="gzip")


def read_json_lines(spark: SparkSession, out_dir: str, key_alias: str) -> DataFrame:
    """(key_alias, document): the written documents with their ``id``."""
    return spark.read.text(out_dir).select(
        F.get_json_object("value", "$.id").cast("bigint").alias(key_alias), F.col("value").alias("document"))
