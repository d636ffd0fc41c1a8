"""DuckDB SQL for the expected result of the car feed stream after all input is processed."""

from fitloom.plans.car_scoring_sql import PREDICTION
from fitloom.plans.cars_sql import LATEST_MESSAGES

CURRENT_PREDICTIONS = f"""
SELECT row_id, model_id, message_id, sent_at, {PREDICTION} AS predicted FROM ({LATEST_MESSAGES}), linear_models
"""
