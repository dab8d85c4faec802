"""The status a request had at any past moment, rebuilt from its commands."""
from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.operators.requests import request_commands
from stockyard.sources.tables import Tables

# The status that each command gives a request. Received supplies are completed at once.
STATUS_AFTER = {
    "approve_request": "approved", "reject_request": "rejected", "fulfill": "waiting_pickup", "receive": "in_use",
    "start_return": "pending_return", "return": "returning", "complete": "completed", "cancel_request": "cancelled",
}


def request_status_timeline(t: Tables) -> DataFrame:
    """Periods of equal status per request, without gaps: from the first command that sets it to the next change.

    Requests with a backload number can be neither cancelled nor deleted, and closed ones
    (completed or cancelled) cannot be cancelled. A deletion ends the last period. A second
    cancel in a row changes nothing, so whether a cancel counts depends only on the last
    other command before it. All windows share one shuffle by request.
    """
    requests = t.user_requests.select(F.col("id").alias("request_id"), "type", F.col("status").alias("stored"),
                                      (F.coalesce("backload_doc_no", F.lit("")) != "").alias("backloaded")).dropDuplicates(["request_id"])
    sets = F.create_map(*[F.lit(x) for pair in STATUS_AFTER.items() for x in pair])
    status = F.when((F.col("action") == "receive") & (F.col("type") == "supply"), "completed").otherwise(sets[F.col("action")])
    steps = (request_commands(t, [*STATUS_AFTER, "delete_request"]).select("request_id", "ts", "seq", "action")
             .join(requests, "request_id")
             .filter(~(F.col("backloaded") & F.col("action").isin("cancel_request", "delete_request")))
             .withColumn("status", status))
    in_order = Window.partitionBy("request_id").orderBy("ts", "seq")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_cancel = F.col("action") == "cancel_request"
    before = F.coalesce(F.last(F.when(~is_cancel, F.col("status")), ignorenulls=True).over(so_far), F.col("stored"), F.lit(""))
    deletions = F.count_if(F.col("action") == "delete_request").over(so_far)
    counted = (steps.withColumn("before", before).withColumn("deletions", deletions)
               .filter((F.col("deletions") == 0) | ((F.col("deletions") == 1) & (F.col("action") == "delete_request")))
               .filter(~(is_cancel & F.col("before").isin("cancelled", "completed"))))
    # A deletion has no status of its own; it only closes the period before it.
    changes = counted.withColumn("previous", F.lag("status").over(in_order)).filter(~F.col("status").eqNullSafe(F.col("previous")))
    return (changes.withColumn("period", F.row_number().over(in_order)).withColumn("valid_to", F.lead("ts").over(in_order))
            .filter(F.col("status").isNotNull())
            .select("request_id", "period", "status", F.col("ts").alias("valid_from"), "valid_to"))
