"""A batch of commands moves each large table over the network once."""
from stockyard.operators import stock
from stockyard.operators.replay import line_steps, next_lines, request_steps
from stockyard.sources.tables import Tables
from tests.helpers import command, tables


def _shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_request_lines_are_shuffled_once(spark, sf001, tmp_path):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")   # as with tables too large to broadcast
    try:
        def keep(df, name):
            df.write.parquet(f"{tmp_path}/{name}")
            return spark.read.parquet(f"{tmp_path}/{name}")

        t = Tables(spark, sf001).replace(commands_distinct=True)
        steps = keep(request_steps(t), "steps")
        lines = line_steps(t, steps)
        assert _shuffles(lines) <= 3       # commands, lines, and their common order
        line_log = keep(lines, "lines")
        draws = keep(stock.supply_draws(t), "draws")
        assert _shuffles(next_lines(t, line_log, draws)) <= 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_first_result_of_a_unit_decides_whether_it_is_damaged(spark):
    result = lambda unit, condition: {"unit_id": unit, "condition": condition}
    t = tables(spark, user_requests=[{"id": 1, "type": "equipment", "status": "returned"}],
               user_request_items=[{"id": 10, "request_id": 1, "item_type": "equipment", "equipment_id": 9, "unit_ids": [5, 6, 7]},
                                   {"id": 11, "request_id": 1, "item_type": "equipment", "equipment_id": 9, "unit_ids": [8]}],
               command_log=[command("a", 1, "2024-01-02 09:00", "complete", 1, {"results": [
                   result(5, "good"), result(5, "damaged"), result("6", "damaged"), result(6, "good"), result("x", "damaged"),
                   result(8, "damaged")]})])
    found = {r.line_id: (r.damaged, r.latest) for r in line_steps(t, request_steps(t)).collect()}
    assert found == {10: ([6], True), 11: ([8], True)}
