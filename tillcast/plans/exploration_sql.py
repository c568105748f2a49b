"""DuckDB reference queries for the exploration jobs."""

from tillcast.plans.common_sql import HISTORY, TOTALS

SERIES_PROFILE = f"""
WITH {TOTALS}
SELECT store, count(*) AS n_days, min(ds) AS first_ds, max(ds) AS last_ds,
       max(ds) - min(ds) + 1 - count(*) AS n_absent, count(*) - count(y) AS n_missing,
       avg(y) AS mean_y, stddev_samp(y) AS std_y, min(y) AS min_y, max(y) AS max_y
FROM totals GROUP BY store"""

SEASONAL_INDICES = f"""
WITH {HISTORY},
slots AS (
    SELECT store, 'weekday' AS season, isodow(ds) AS slot, y FROM history
    UNION ALL SELECT store, 'month', month(ds), y FROM history),
overall AS (SELECT store, avg(y) AS mu FROM history GROUP BY store)
SELECT store, season, slot, count(*) AS n, avg(y) AS mean_y, avg(y) / any_value(mu) AS seasonal_index
FROM slots JOIN overall USING (store) GROUP BY 1, 2, 3"""

AUTOCORRELATION_BY_LAG = f"""
WITH {HISTORY},
overall AS (SELECT store, avg(y) AS mu FROM history GROUP BY store),
lagged AS (SELECT *, unnest(range(1, 29))::INT AS lag_days FROM history JOIN overall USING (store))
SELECT a.store, lag_days, count(b.y) AS n_pairs,
       CASE WHEN min(a.y) < max(a.y) THEN sum((a.y - mu) * (b.y - mu)) / sum((a.y - mu) ^ 2) END AS acf
FROM lagged a LEFT JOIN history b ON b.store = a.store AND b.ds = a.ds + lag_days GROUP BY 1, 2"""

STATIONARITY_TEST = f"""
WITH {HISTORY},
z AS (
    SELECT store, 0 AS diff_order, ds, y AS z FROM history
    UNION ALL
    SELECT a.store, 1, a.ds, a.y - b.y FROM history a LEFT JOIN history b ON b.store = a.store AND b.ds = a.ds - 1),
pairs AS (
    SELECT a.store, a.diff_order, a.z - b.z AS change, CASE WHEN a.z IS NOT NULL THEN b.z END AS level
    FROM z a LEFT JOIN z b ON b.store = a.store AND b.diff_order = a.diff_order AND b.ds = a.ds - 1),
lines AS (
    SELECT store, diff_order, regr_slope(change, level) AS b, regr_intercept(change, level) AS a,
           regr_sxx(change, level) AS sxx
    FROM pairs GROUP BY 1, 2),
fits AS (
    SELECT store, diff_order, sxx, count(change) AS n, sum((change - a - b * level) ^ 2) / (n - 2) AS variance,
           CASE WHEN n >= 20 AND min(level) < max(level) AND variance >= 1e-9 THEN b END AS slope
    FROM pairs JOIN lines USING (store, diff_order) GROUP BY store, diff_order, sxx, b)
SELECT store, diff_order, n, slope, slope / sqrt(variance / sxx) AS t_stat, t_stat < -2.86 AS stationary FROM fits"""

WEEKLY_DECOMPOSITION = f"""
WITH {HISTORY},
smoothed AS (
    SELECT a.store, a.ds, a.y, isodow(a.ds) AS weekday, avg(b.y) AS trend
    FROM (SELECT *, ds + unnest(range(-3, 4))::INT AS near FROM history) a
    JOIN history b ON b.store = a.store AND b.ds = a.near GROUP BY 1, 2, 3),
effects AS (
    SELECT store, weekday, avg(y - trend) - avg(avg(y - trend)) OVER (PARTITION BY store) AS seasonal
    FROM smoothed GROUP BY 1, 2)
SELECT store, ds, y, trend, seasonal, y - trend - seasonal AS remainder
FROM smoothed JOIN effects USING (store, weekday)"""

PROMOTION_UPLIFT = f"""
WITH {TOTALS},
valid AS (
    SELECT DISTINCT promo_id, store, start_date, end_date FROM promotions
    WHERE store IS NOT NULL AND start_date <= end_date),
days AS (
    SELECT *, EXISTS (FROM valid v WHERE v.store = t.store AND t.ds BETWEEN start_date AND end_date) AS promoted
    FROM totals t),
sides AS (
    SELECT promo_id, store, CASE WHEN ds BETWEEN start_date AND end_date THEN y END AS during,
           CASE WHEN start_date - ds BETWEEN 1 AND 28 AND NOT promoted THEN y END AS earlier
    FROM valid LEFT JOIN days USING (store))
SELECT promo_id, store, count(during) AS n_promo, avg(during) AS mean_promo, count(earlier) AS n_base,
       avg(earlier) AS mean_base, CASE WHEN mean_base > 0 THEN mean_promo / mean_base - 1 END AS uplift
FROM sides GROUP BY 1, 2"""

HOLIDAY_EFFECTS = f"""
WITH {TOTALS}
SELECT market, holiday, count(*) AS n, sum(t.y) AS actual, sum((a.y + b.y) / 2) AS baseline,
       CASE WHEN baseline > 0 THEN actual / baseline - 1 END AS effect
FROM (SELECT DISTINCT * FROM holiday_calendar WHERE holiday IS NOT NULL) JOIN stores s USING (market)
JOIN totals t ON t.store = s.store AND t.ds = holiday_date
JOIN totals a ON a.store = s.store AND a.ds = holiday_date - 7
JOIN totals b ON b.store = s.store AND b.ds = holiday_date + 7
WHERE t.y + a.y + b.y IS NOT NULL GROUP BY 1, 2"""
