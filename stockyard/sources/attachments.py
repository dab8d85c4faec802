"""Inspection attachments loaded from files, one table row per file.

Files are laid out as ``<folder>/request_id=<id>/<name>``; the ``binaryFile``
source reads each file's bytes, path and modification time, and the request id is
taken from the folder name in the path.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Media types by file extension.
MEDIA_TYPES = {"jpg": "image/jpeg", "jpeg": "image/jpeg", "png": "image/png", "gif": "image/gif",
               "webp": "image/webp", "txt": "text/plain"}


def load_attachments(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """The attachment table: id, request_id, filename, mimetype, data, created_at."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(folder))
    ext = F.lower(F.regexp_extract("path", r"\.([A-Za-z0-9]+)$", 1))
    mapping = F.create_map(*[F.lit(x) for kv in MEDIA_TYPES.items() for x in kv])
    return files.select(
        F.abs(F.xxhash64("path")).alias("id"), F.regexp_extract("path", r"/request_id=([0-9]+)/", 1).try_cast("bigint").alias("request_id"),
        F.regexp_extract("path", r"([^/]+)$", 1).alias("filename"),
        F.coalesce(F.element_at(mapping, ext), F.lit("application/octet-stream")).alias("mimetype"),
        F.col("content").alias("data"), F.col("modificationTime").alias("created_at"))


def list_attachments(images: DataFrame, request_ids: DataFrame | None = None) -> DataFrame:
    """Attachments of the given requests (all when None), oldest first within each.

    The content is returned base64-encoded, as clients receive it.
    """
    if request_ids is not None:
        images = images.join(request_ids.select("request_id").distinct(), "request_id", "left_semi")
    w = Window.partitionBy("request_id").orderBy("created_at", "id")
    return images.select("request_id", F.row_number().over(w).alias("position"), "id", "filename", "mimetype",
                         "created_at", F.base64("data").alias("data_base64"), F.length("data").alias("bytes"))
