"""DuckDB reference query for the call stream's output after all input has been processed."""

from tillcast.plans.common_sql import MODELS, prediction_cte
from tillcast.plans.endpoints_sql import CALLS, OUTCOMES
from tillcast.plans.scoring_sql import NEXT_DATES

_SUCCESSFUL_CALLS = f"SELECT *, {NEXT_DATES} FROM outcomes JOIN deployed USING (endpoint) WHERE outcome = 'ok'"

STREAM_REQUEST_SCORING = f"""
WITH {MODELS}, {CALLS}, {OUTCOMES}, {prediction_cte(_SUCCESSFUL_CALLS)}
SELECT call_id, endpoint, ds, yhat, yhat_upper, yhat_lower FROM predicted"""
