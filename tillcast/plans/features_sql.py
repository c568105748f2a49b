"""DuckDB reference queries for the feature jobs."""

from tillcast.plans.common_sql import HISTORY, TOTALS, days_after

ROLLING_SALES_FEATURES = f"""
WITH {TOTALS}
SELECT t.store, t.ds, t.y, avg(p.y) FILTER (p.ds >= t.ds - 7) AS mean_7, avg(p.y) AS mean_28, count(p.y) AS n_28,
       min(p.y) AS min_28, max(p.y) AS max_28, stddev_samp(p.y) AS std_28
FROM (SELECT *, ds - unnest(range(1, 29))::INT AS earlier FROM totals) t
LEFT JOIN totals p ON p.store = t.store AND p.ds = t.earlier
GROUP BY t.store, t.ds, t.y"""

LAG_CALENDAR_FEATURES = f"""
WITH {TOTALS}
SELECT t.store, t.ds, t.y, a.y AS lag_1, b.y AS lag_7, c.y AS lag_14, d.y AS lag_364,
       isodow(t.ds) AS iso_weekday, isodow(t.ds) > 5 AS is_weekend, week(t.ds) AS iso_week,
       month(t.ds) AS month_no, dayofyear(t.ds) AS day_of_year
FROM totals t
LEFT JOIN totals a ON a.store = t.store AND a.ds = t.ds - 1
LEFT JOIN totals b ON b.store = t.store AND b.ds = t.ds - 7
LEFT JOIN totals c ON c.store = t.store AND c.ds = t.ds - 14
LEFT JOIN totals d ON d.store = t.store AND d.ds = t.ds - 364"""


def _fourier_terms(period: float, order: int) -> str:
    angle = f"2 * pi() * i * (ds - DATE '1970-01-01') / {period}"
    return f"flatten([[sin({angle}), cos({angle})] FOR i IN range(1, {order + 1})])"


SEASONAL_DESIGN_TERMS = f"""
WITH {HISTORY},
ends AS (SELECT store, min(ds) AS first_ds, max(ds) AS last_ds FROM history GROUP BY store HAVING count(*) > 1)
SELECT store, ds, y, (ds - first_ds) / (last_ds - first_ds) AS t,
       {_fourier_terms(365.25, 10)} AS yearly, {_fourier_terms(7, 3)} AS weekly, {_fourier_terms(1, 4)} AS daily
FROM history JOIN ends USING (store)"""

HOLIDAY_PROMOTION_FEATURES = f"""
WITH {TOTALS},
ends AS (SELECT store, max(ds) AS last_ds FROM totals GROUP BY store),
days AS (SELECT store, ds FROM totals UNION SELECT store, unnest({days_after("last_ds", 10)}) FROM ends),
holidays AS (
    SELECT store, ds, count(*) FILTER (holiday_date = ds) > 0 AS is_holiday,
           min(holiday) FILTER (holiday_date = ds) AS holiday,
           min(holiday_date - ds) FILTER (holiday_date >= ds) AS days_to_holiday
    FROM days LEFT JOIN stores USING (store) LEFT JOIN holiday_calendar USING (market) GROUP BY store, ds),
promoted AS (
    SELECT store, ds, count(DISTINCT promo_id) FILTER (ds BETWEEN start_date AND end_date) AS n_promotions,
           coalesce(max(discount) FILTER (ds BETWEEN start_date AND end_date AND isfinite(discount)), 0) AS discount
    FROM days LEFT JOIN promotions USING (store) GROUP BY store, ds)
SELECT * FROM holidays JOIN promoted USING (store, ds)"""
