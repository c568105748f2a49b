"""Response payloads are written and read within their partition and are never shuffled."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tests.support import session_settings
from tillcast.plans.common import read_deployed_endpoints
from tillcast.plans.end_to_end import ledger_to_report
from tillcast.serving import calls
from tillcast.sources.scratch import materialize
from tillcast.sources.tables import SnapshotTable

STATIC_PLAN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def get_exchange_and_sort_columns(df: DataFrame) -> set[str]:
    """Return the columns that pass through a shuffle, broadcast or sort in the physical plan."""
    columns = set()
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() in ("Exchange", "BroadcastExchange", "Sort"):
            columns.update(node.schema().fieldNames())
    return columns


def test_pipeline_never_shuffles_broadcasts_or_sorts_responses(
    spark, awkward, monkeypatch
):
    columns_by_table = {}
    original_replace = SnapshotTable.replace

    def spy_replace(table, df, *args):
        columns_by_table[table.location.rpartition("/")[2]] = (
            get_exchange_and_sort_columns(df)
        )
        return original_replace(table, df, *args)

    monkeypatch.setattr(SnapshotTable, "replace", spy_replace)
    with session_settings(spark, STATIC_PLAN_CONF):
        assert not ledger_to_report(spark, awkward).isEmpty()
    assert (
        "call_id" in columns_by_table["responses"]
        and "yhat" in columns_by_table["report"]
    )
    assert [
        table
        for table, columns in columns_by_table.items()
        if columns & {"response", "predictions"}
    ] == []


def test_hot_endpoint_calls_are_spread_across_tasks_and_answered_once(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(calls, "CALLS_PER_TASK", 10)
    endpoint = materialize(
        read_deployed_endpoints(spark, awkward)
        .filter("has_model")
        .orderBy("endpoint")
        .limit(1)
    )
    routed_calls = endpoint.selectExpr(
        "explode(sequence(1, 400)) AS call_id", "endpoint", "'ok' AS outcome"
    )
    with session_settings(spark, STATIC_PLAN_CONF):
        responses = (
            calls.predict_json_responses(routed_calls, endpoint)
            .withColumn("task", spark_partition_id())
            .toArrow()
        )
    assert sorted(responses["call_id"].to_pylist()) == list(range(1, 401))
    assert (
        len(responses["response"].unique()) == 1
        and max(Counter(responses["task"].to_pylist()).values()) < 300
    )
