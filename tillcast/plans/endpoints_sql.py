"""DuckDB reference queries for the endpoint jobs."""

from tillcast.plans.common_sql import HISTORY, MODELS, TOTALS, prediction_cte
from tillcast.plans.scoring_sql import SCORING_DATES


def _extract_json_array(document: str, key: str) -> str:
    parsed = f"try_cast({document} AS JSON)"
    return f"CASE WHEN json_type({parsed}, '$.{key}') = 'ARRAY' THEN json_extract({parsed}, '$.{key}[*]') END"


def _is_json_number(key: str) -> str:
    return f"json_type(element, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"


def _extract_json_number(key: str) -> str:
    return f"CASE WHEN {_is_json_number(key)} THEN json_extract(element, '$.{key}')::DOUBLE END AS {key}"


_DATE = r"""try_cast(regexp_extract(
    regexp_replace(json_extract_string(element, '$.ds'), '^0000', ''), '^\d{4}-\d\d-\d\d') AS DATE)"""

CALLS = f"""calls AS (
    SELECT *, {_extract_json_array("request", "dataframe_records")} AS records FROM (SELECT DISTINCT * FROM endpoint_calls))"""

OUTCOMES = """outcomes AS (
    SELECT call_id, endpoint,
           CASE WHEN endpoint NOT IN (SELECT endpoint FROM deployments) THEN 'no_endpoint'
                WHEN endpoint NOT IN (SELECT endpoint FROM deployed) THEN 'no_model'
                WHEN records IS NULL THEN 'bad_request' ELSE 'ok' END AS outcome
    FROM calls)"""

_DECODED = f"""{CALLS},
listed AS (SELECT call_id, store, {_extract_json_array("response", "predictions")} AS items FROM calls WHERE status_code = 200),
elements AS (SELECT call_id, store, generate_subscripts(items, 1) AS pos, unnest(items) AS element FROM listed),
decoded AS (
    SELECT call_id, store, pos, {_DATE} AS ds, {_extract_json_number("yhat")}, {_extract_json_number("yhat_upper")}, {_extract_json_number("yhat_lower")}
    FROM elements)"""

VALIDATE_REQUEST_DOCUMENTS = f"""
WITH {CALLS},
counted AS (
    SELECT call_id, json_type(try_cast(request AS JSON)) AS kind, coalesce(len(records), 0) AS n_records,
           coalesce(len([1 FOR element IN records IF {_DATE} IS NULL]), 0) AS n_bad_ds,
           coalesce(len([1 FOR element IN records IF json_type(element, '$.y') <> 'NULL' AND NOT {_is_json_number("y")}]), 0)
               AS n_bad_y
    FROM calls)
SELECT call_id,
       CASE WHEN kind IS DISTINCT FROM 'OBJECT' THEN 'malformed' WHEN n_records = 0 THEN 'no_records'
            WHEN n_bad_ds > 0 OR n_bad_y > 0 THEN 'bad_records' ELSE 'ok' END AS verdict,
       n_records, n_bad_ds, n_bad_y
FROM counted"""

ANSWER_LOGGED_REQUESTS = f"""
WITH {MODELS}, {CALLS}, {OUTCOMES}, {prediction_cte(f"SELECT * EXCLUDE (history_ds), {SCORING_DATES} FROM deployed")},
responses AS (
    SELECT endpoint, 'ok' AS outcome, count(*) AS n_predictions, max(ds) AS final_ds,
           list_sum(list(yhat ORDER BY ds DESC)[1:10]) AS future_total
    FROM predicted GROUP BY endpoint)
SELECT call_id, outcome, n_predictions, final_ds, future_total
FROM outcomes LEFT JOIN responses USING (endpoint, outcome)"""

PREDICT_REQUESTED_DATES = f"""
WITH {MODELS}, {CALLS},
asked AS (
    SELECT DISTINCT call_id, endpoint, {_DATE} AS ds
    FROM (SELECT call_id, endpoint, unnest(records) AS element FROM calls)),
{prediction_cte("SELECT * FROM asked JOIN deployed USING (endpoint) WHERE ds IS NOT NULL")}
SELECT call_id, ds, yhat, yhat_upper, yhat_lower FROM predicted"""

DECODE_PREDICTION_RESPONSES = f"WITH {_DECODED} SELECT * FROM decoded"

RECENT_FORECAST_REPORT = f"""
WITH {HISTORY}, {_DECODED},
newest AS (
    SELECT call_id FROM calls WHERE call_id IN (SELECT call_id FROM decoded)
    QUALIFY row_number() OVER (PARTITION BY store ORDER BY called_at DESC, call_id DESC) = 1),
ends AS (SELECT store, max(ds) AS last_ds FROM history GROUP BY store)
SELECT store, call_id, pos, ds, y, yhat, yhat_lower, yhat_upper
FROM decoded JOIN newest USING (call_id) JOIN ends USING (store) LEFT JOIN history USING (store, ds)
WHERE ds >= last_ds - 60"""

ENDPOINT_ACCURACY_REPORT = f"""
WITH {TOTALS}, {_DECODED},
counts AS (
    SELECT endpoint, count(*) AS n_calls, count(*) FILTER (status_code IS DISTINCT FROM 200) AS n_failed,
           count(*) FILTER (status_code = 200 AND call_id NOT IN (SELECT call_id FROM decoded)) AS n_empty
    FROM calls GROUP BY endpoint),
errors AS (
    SELECT endpoint, count(*) AS n_pairs, avg(abs(y - yhat)) AS mae, sqrt(avg((y - yhat) ^ 2)) AS rmse
    FROM decoded JOIN totals USING (store, ds) JOIN calls USING (call_id)
    WHERE isfinite(yhat) AND y IS NOT NULL GROUP BY endpoint)
SELECT counts.*, coalesce(n_pairs, 0) AS n_pairs, mae, rmse FROM counts LEFT JOIN errors USING (endpoint)"""
