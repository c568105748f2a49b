"""DuckDB reference queries for the sales streams' output after all input has been processed."""

from tillcast.plans.common_sql import RECEIPTS, TOTALS, UPLOADED_LINES

STREAM_DAILY_TOTALS = f"""
WITH {TOTALS}, loads AS (SELECT store, date AS ds, max(loaded_at) AS last_loaded_at FROM sales_ledger GROUP BY 1, 2)
SELECT * FROM totals JOIN loads USING (store, ds)"""

STREAM_HOURLY_RECEIPTS = f"""
WITH {RECEIPTS}
SELECT store, date_trunc('hour', sold_at) AS hour_start, count(*) AS n_receipts, coalesce(sum(sales), 0) AS y,
       count(*) FILTER (received_at - sold_at > INTERVAL 1 HOUR) AS n_late
FROM receipts GROUP BY 1, 2"""

STREAM_UPLOAD_FILES = f"""
WITH {UPLOADED_LINES}
SELECT file_name, count(*) FILTER (status = 'ok') AS n_ok, count(*) FILTER (status IN ('blank', 'header')) AS n_skipped,
       count(*) - n_ok - n_skipped AS n_rejected, min(ds) AS first_ds, max(ds) AS last_ds, sum(sales) AS total_sales
FROM uploaded GROUP BY file_name"""
