"""DuckDB reference queries for the registry and deployment jobs."""

from tillcast.plans.common_sql import MODELS, RUN_VALUES

LATEST_MODEL_VERSIONS = f"""
WITH {MODELS}, names AS (SELECT name FROM model_registry UNION SELECT name FROM deployments)
SELECT name, (SELECT count(version_no) FROM versions v WHERE v.name = names.name) AS n_versions,
       coalesce(version_no, 1) AS latest_version, run_id, coalesce(usable, false) AS usable
FROM names LEFT JOIN latest USING (name)"""

VERSION_METRIC_HISTORY = f"""
WITH {MODELS}, {RUN_VALUES},
scored AS (
    SELECT run_id, name, version_no AS version,
           max(value) FILTER (metric = 'mae') AS mae, max(value) FILTER (metric = 'mse') AS mse,
           max(value) FILTER (metric = 'rmse') AS rmse, max(value) FILTER (metric = 'mape') AS mape
    FROM versions LEFT JOIN run_values USING (run_id) WHERE version_no IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, lag(version) OVER w AS previous_version, rmse - lag(rmse) OVER w AS rmse_change
FROM scored WINDOW w AS (PARTITION BY name ORDER BY version, run_id)"""

DEPLOY_LATEST_VERSIONS = f"""
WITH {MODELS},
endpoints AS (
    SELECT endpoint, name, version AS old_version, false AS is_new FROM deployments
    UNION
    SELECT name, name, NULL, true FROM model_registry
    WHERE name NOT IN (SELECT name FROM deployments UNION SELECT endpoint FROM deployments))
SELECT endpoint, name, old_version, coalesce(version_no, 1) AS version,
       CASE WHEN is_new THEN 'created' WHEN old_version = coalesce(version_no, 1)::VARCHAR THEN 'unchanged'
            ELSE 'updated' END AS action
FROM endpoints LEFT JOIN latest USING (name)"""

PROMOTE_BEST_VERSIONS = f"""
WITH {MODELS}, {RUN_VALUES},
best AS (
    SELECT name, version, version_no, run_id, value, count(*) OVER (PARTITION BY name) AS n_candidates
    FROM versions JOIN run_values USING (run_id)
    WHERE metric = 'rmse' AND value IS NOT NULL AND version_no IS NOT NULL AND usable
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY value, version_no DESC, run_id DESC) = 1)
SELECT name, version_no AS best_version, run_id, value AS rmse, n_candidates,
       (SELECT count(*) FROM deployments d WHERE d.name = best.name AND d.version IS DISTINCT FROM best.version)
           AS n_switched
FROM best"""
