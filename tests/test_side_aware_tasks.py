"""Side-aware picks deal large match tables to more tasks, with the same result."""

from pickwise.operators import picks


def test_tasks_grow_with_the_table(spark, spark_session_for_props, monkeypatch):
    rows = spark_session_for_props["rows"]
    want = picks.side_aware_picks(rows, ["a"], ["f"]).collect()
    monkeypatch.setattr(picks, "ROWS_A_TASK", 1)
    many = picks.side_aware_picks(rows, ["a"], ["f"])
    assert "RepartitionByExpression [match_id" in many._jdf.queryExecution().optimizedPlan().toString()
    assert f", {rows.count() + 1}" in many._jdf.queryExecution().optimizedPlan().toString()
    assert many.collect() == want != []
