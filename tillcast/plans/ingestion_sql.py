"""DuckDB reference queries for the ingestion jobs."""

from tillcast.plans.common_sql import RECEIPTS, TOTALS, UPLOADED_LINES

LOAD_SALES_UPLOADS = (
    f"WITH {UPLOADED_LINES} SELECT upload_id, status, ds, store, sales FROM uploaded"
)

LEDGER_QUALITY_REPORT = """
SELECT store, count(*) AS n_rows, count(*) - count(DISTINCT line_id) AS n_repeats,
       count(*) FILTER (date IS NULL) AS n_no_date,
       count(*) FILTER (sales IS NULL OR NOT isfinite(sales)) AS n_missing,
       count(*) FILTER (sales = 0) AS n_zero,
       count(*) FILTER (isfinite(sales) AND sales < 0) AS n_negative,
       count(*) FILTER (loaded_at::DATE - date > 1) AS n_late,
       coalesce(store IN (SELECT store FROM stores), false) AS listed
FROM sales_ledger GROUP BY store"""

DAILY_STORE_TOTALS = f"WITH {TOTALS} SELECT * FROM totals"

WEEKLY_MONTHLY_TOTALS = f"""
WITH {TOTALS}
SELECT store, 'week' AS grain, date_trunc('week', ds)::DATE AS period_start,
       count(y) AS n_days, sum(y) AS y, count(y) = 7 AS is_complete
FROM totals GROUP BY 1, 2, 3
UNION ALL
SELECT store, 'month', date_trunc('month', ds)::DATE, count(y), sum(y), count(y) = day(last_day(min(ds)))
FROM totals GROUP BY 1, 2, 3"""

DAILY_TOTALS_FROM_RECEIPTS = f"""
WITH {RECEIPTS}
SELECT store, (sold_at + to_minutes(coalesce(utc_offset_min, 0)))::DATE AS ds, count(*) AS n_receipts, sum(sales) AS y
FROM receipts LEFT JOIN stores USING (store) GROUP BY 1, 2"""

HOURLY_SALES_GRID = f"""
WITH {RECEIPTS},
hours AS (SELECT *, date_trunc('hour', sold_at) AS hour_start FROM receipts),
grid AS (
    SELECT store, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM hours GROUP BY store)
SELECT store, hour_start, count(receipt_id) AS n_receipts, coalesce(sum(sales), 0) AS y
FROM grid LEFT JOIN hours USING (store, hour_start) GROUP BY 1, 2"""

MERGE_LATE_SALES = f"""
WITH {TOTALS},
sides AS (
    SELECT store, date AS ds, sum(sales) FILTER (loaded_at < '2024-06-01') AS early_sum,
           bool_or(loaded_at < '2024-06-01') AS early, bool_or(loaded_at >= '2024-06-01') AS late
    FROM sales_ledger GROUP BY 1, 2)
SELECT store, ds, CASE WHEN isfinite(early_sum) THEN early_sum END AS y_before, y, n_lines,
       CASE WHEN NOT early THEN 'inserted' WHEN late THEN 'updated' ELSE 'unchanged' END AS action
FROM totals JOIN sides USING (store, ds)"""
