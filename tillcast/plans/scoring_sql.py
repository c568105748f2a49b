"""DuckDB reference queries for the scoring jobs."""

from tillcast.plans.common_sql import (
    MODELS,
    RUN_VALUES,
    TOTALS,
    days_after,
    prediction_cte,
)

SCORING_DATES = (
    f"unnest(list_distinct(history_ds || {days_after('last_ds', 10)})) AS ds"
)
NEXT_DATES = f"unnest({days_after('last_ds', 10)}) AS ds"

_LATEST_PREDICTIONS = prediction_cte(
    f"SELECT * EXCLUDE (history_ds), {SCORING_DATES} FROM latest WHERE usable"
)

SCORE_LATEST_MODELS = f"""
WITH {MODELS}, {_LATEST_PREDICTIONS}
SELECT name, version_no AS version, store, ds, yhat, yhat_upper, yhat_lower FROM predicted"""

SCORE_DEPLOYED_VERSIONS = f"""
WITH {MODELS}, {prediction_cte(f"SELECT *, {NEXT_DATES} FROM deployed")}
SELECT endpoint, name, version, ds, yhat, yhat_upper, yhat_lower FROM predicted"""

FORECAST_COMPONENTS = f"""
WITH {MODELS}, {_LATEST_PREDICTIONS}
SELECT name, ds, trend, yearly_part AS yearly, weekly_part AS weekly, daily_part AS daily,
       yearly_part + weekly_part + daily_part AS additive_terms, yhat
FROM predicted"""

LONG_HORIZON_INTERVALS = f"""
WITH {MODELS}, {prediction_cte(f"SELECT *, unnest({days_after('last_ds', 90)}) AS ds FROM latest WHERE usable")}
SELECT name, ds, ds - last_ds AS lead_days, yhat,
       yhat - 1.2815515655446004 * deviation AS lower_80, yhat + 1.2815515655446004 * deviation AS upper_80,
       yhat_lower AS lower_95, yhat_upper AS upper_95
FROM predicted"""

STORED_TREND_CHANGES = f"""
WITH {MODELS},
places AS (SELECT *, last_ds - first_ds AS span, unnest(range(1, len(deltas) + 1)) AS pos FROM latest WHERE usable)
SELECT name, pos, store,
       CASE WHEN changepoints[pos] BETWEEN 0 AND 1 THEN first_ds + floor(changepoints[pos] * span + 0.5)::INT END
           AS change_ds,
       y_scale * (k + coalesce(list_sum(deltas[1:pos - 1]), 0)) / span AS slope_before,
       slope_before + y_scale * deltas[pos] / span AS slope_after
FROM places WHERE abs(deltas[pos]) >= 0.01"""

_NEW_DAYS = "SELECT l.*, ds, y FROM latest l JOIN totals USING (store) WHERE usable AND ds > last_ds AND y IS NOT NULL"

VALIDATE_MODELS_ON_NEW_DATA = f"""
WITH {TOTALS}, {MODELS}, {RUN_VALUES}, {prediction_cte(_NEW_DAYS)},
errors AS (
    SELECT name, count(*) AS n, avg(abs(y - yhat)) AS mae, sqrt(avg((y - yhat) ^ 2)) AS rmse,
           avg((y BETWEEN yhat_lower AND yhat_upper)::INT) AS coverage
    FROM predicted GROUP BY name)
SELECT name, version_no AS version, store, coalesce(n, 0) AS n, mae, rmse, coverage, value AS logged_rmse,
       CASE WHEN value > 0 THEN rmse / value END AS rmse_ratio
FROM latest LEFT JOIN errors USING (name) LEFT JOIN (FROM run_values WHERE metric = 'rmse') USING (run_id)
WHERE usable"""
