"""Champion/challenger evaluation of new model versions against deployed ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, posexplode, struct, when

from tillcast.models.prediction import COEFFICIENTS, predict_at
from tillcast.operators.skew import salted_join


def compare_champion_challenger(
    endpoints: DataFrame, challengers: DataFrame
) -> DataFrame:
    """Evaluate each endpoint's champion and challenger on the same days, and select the ``version`` to serve.

    ``endpoints`` comes from :func:`~tillcast.registry.deployments.endpoint_models`. ``challengers`` has
    one registry row per model name, with its ``holdout``. The test set is the non-null holdout days
    after the champion's training period. ``action`` is the first match among 'no_challenger',
    'replaced' (no usable champion), 'promoted' (the challenger has a lower RMSE) and 'kept'.
    """
    model_struct = struct(*COEFFICIENTS)
    endpoint_cols = ["endpoint", "name", "old_version", "updated_at", "has_model"]
    champions = endpoints.withColumnRenamed("version", "old_version")
    champions = champions.select(
        *endpoint_cols, when(col("has_model"), model_struct).alias("champion")
    )
    challenger_models = challengers.select(
        "name",
        expr("int(version) AS challenger_version"),
        "holdout",
        model_struct.alias("rival"),
    )
    candidates = (
        salted_join(champions, challenger_models, ["name"], "endpoint", "left")
        .withColumn(
            "days",
            expr(
                "filter(holdout, d -> d.y IS NOT NULL AND (d.ds <= champion.last_ds) IS NOT TRUE)"
            ),
        )
        .select(
            *endpoint_cols,
            "challenger_version",
            "days",
            posexplode(array("champion", "rival")),
        )
        .select(*endpoint_cols, "challenger_version", "days", "pos", "col.*")
    )
    rmse_template = "sqrt(avg(pow(y - yhat, 2)) FILTER (WHERE pos = {})) AS {}_rmse"
    metrics = (
        predict_at(candidates, "days", keep_empty=True)
        .groupBy(*endpoint_cols, "challenger_version")
        .agg(
            expr("count(y) FILTER (WHERE pos = 1) AS n_test"),
            *[
                expr(rmse_template.format(pos, role))
                for pos, role in enumerate(("champion", "challenger"))
            ],
        )
    )
    action = expr("""CASE WHEN challenger_version IS NULL THEN 'no_challenger'
                            WHEN NOT has_model THEN 'replaced'
                            WHEN challenger_rmse < champion_rmse THEN 'promoted'
                            ELSE 'kept' END""")
    version = expr(
        "if(action IN ('replaced', 'promoted'), string(challenger_version), old_version)"
    )
    return (
        metrics.withColumn("action", action)
        .withColumn("version", version)
        .drop("has_model")
    )
