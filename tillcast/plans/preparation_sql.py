"""DuckDB reference queries for the data preparation jobs."""

from tillcast.plans.common_sql import HISTORY, TOTALS


def _daily_grid_cte(relation: str) -> str:
    dates_sql = "unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY))::DATE"
    return f"grid AS (SELECT store, {dates_sql} AS ds FROM {relation} GROUP BY store)"


_OBSERVED = (
    f"{TOTALS}, observed AS (SELECT store, ds, y FROM totals WHERE y IS NOT NULL)"
)

PREPARE_TRAINING_HISTORY = f"WITH {HISTORY} SELECT * FROM history"

TRAIN_HOLDOUT_SPLIT = f"""
WITH {HISTORY} SELECT store, ds, y, recency, if(recency <= 10, 'holdout', 'train') AS subset FROM ranked"""

OUTLIER_FENCES = f"""
WITH {HISTORY}
SELECT store, n, q1, q3, q3 - q1 AS iqr, 0::DOUBLE AS lower_fence, upper_fence,
       (SELECT count(*) FROM history WHERE history.store = fences.store) AS n_kept
FROM fences"""

REJECTED_TRAINING_DAYS = f"""
WITH {HISTORY}
SELECT store, ds, y, upper_fence,
       CASE WHEN y IS NULL THEN 'missing' WHEN y <= 0 THEN 'not_positive' ELSE 'too_high' END AS reason
FROM training LEFT JOIN fences USING (store) WHERE y IS NULL OR y <= 0 OR y > upper_fence"""

WINSORIZE_TRAINING_DAYS = f"""
WITH {HISTORY},
limited AS (
    SELECT store, ds, y AS y_raw, greatest(0, least(y, upper_fence)) AS y
    FROM training JOIN fences USING (store) WHERE training.y IS NOT NULL)
SELECT *, CASE WHEN y < y_raw THEN 'high' WHEN y > y_raw THEN 'low' ELSE 'no' END AS capped FROM limited"""

NEWEST_DAYS_PREVIEW = f"""
WITH {HISTORY}
SELECT store, row_number() OVER (PARTITION BY store ORDER BY ds DESC) AS pos, ds, y
FROM history QUALIFY pos <= 5 ORDER BY store, pos"""

FUTURE_DATES = f"""
WITH {HISTORY},
leads AS (SELECT store, max(ds) AS last_ds, unnest(range(1, 11))::INT AS lead_days FROM history GROUP BY store)
SELECT store, ds, 0 AS lead_days FROM history UNION ALL SELECT store, last_ds + lead_days, lead_days FROM leads"""

CALENDAR_GAPS = f"""
WITH {_OBSERVED}, {_daily_grid_cte("observed")},
unobserved AS (
    SELECT store, ds, n_lines, ds - (row_number() OVER (PARTITION BY store ORDER BY ds))::INT AS run
    FROM grid LEFT JOIN totals USING (store, ds) WHERE y IS NULL)
SELECT store, min(ds) AS gap_start, max(ds) AS gap_end, count(*) AS n_days, count(n_lines) AS n_reported
FROM unobserved GROUP BY store, run"""

FILL_FORWARD_DAILY_GRID = f"""
WITH {_OBSERVED}, {_daily_grid_cte("totals")}
SELECT g.store, g.ds, o.y, o.ds AS source_ds, coalesce(o.ds < g.ds, false) AS imputed
FROM grid g ASOF LEFT JOIN observed o ON g.store = o.store AND g.ds >= o.ds"""

INTERPOLATE_MISSING_DAYS = f"""
WITH {_OBSERVED}, {_daily_grid_cte("observed")}
SELECT g.store, g.ds, if(a.ds = b.ds, a.y, a.y + (b.y - a.y) * (g.ds - a.ds) / (b.ds - a.ds)) AS y,
       a.ds <> b.ds AS interpolated
FROM grid g
ASOF JOIN observed a ON g.store = a.store AND g.ds >= a.ds
ASOF JOIN observed b ON g.store = b.store AND g.ds <= b.ds"""

IMPUTE_WEEKDAY_MEDIAN = f"""
WITH {HISTORY}, {_daily_grid_cte("training")},
by_weekday AS (SELECT store, isodow(ds) AS weekday, median(y) AS weekday_y FROM training GROUP BY 1, 2),
by_store AS (SELECT store, median(y) AS store_y FROM training GROUP BY 1)
SELECT store, ds, coalesce(y, weekday_y, store_y) AS y,
       CASE WHEN training.y IS NOT NULL THEN 'observed' WHEN weekday_y IS NOT NULL THEN 'weekday'
            WHEN store_y IS NOT NULL THEN 'store' ELSE 'none' END AS method
FROM (SELECT *, isodow(ds) AS weekday FROM grid)
LEFT JOIN training USING (store, ds) LEFT JOIN by_weekday USING (store, weekday) LEFT JOIN by_store USING (store)"""
