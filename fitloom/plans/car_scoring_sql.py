"""DuckDB reference queries for the linear model scoring jobs."""

from fitloom.plans.car_design_sql import CAR_SPLITS
from fitloom.plans.cars_sql import TYPED_FEATURES, TYPED_TARGETS

_WEIGHTED_SUM = """
intercept + w_cylinders * cylinders + w_displacement * displacement
+ w_horsepower * coalesce(horsepower, horsepower_fill) + w_weight * weight + w_acceleration * acceleration
+ w_model_year * model_year + w_origin_2 * if(origin = 2, 1, 0) + w_origin_3 * if(origin = 3, 1, 0)
"""

PREDICTION = f"CASE WHEN isfinite({_WEIGHTED_SUM}) THEN {_WEIGHTED_SUM} END"

LINEAR_PREDICTIONS = f"SELECT model_id, row_id, {PREDICTION} AS predicted FROM linear_models, ({TYPED_FEATURES})"

_RESIDUALS = f"""
SELECT *, mpg - predicted AS miss FROM ({LINEAR_PREDICTIONS}) JOIN ({TYPED_TARGETS}) USING (row_id)
WHERE miss IS NOT NULL
"""

MODEL_SCORES = f"""
SELECT *, row_number() OVER (ORDER BY rmse NULLS LAST, model_id)::INTEGER AS rank
FROM (
    SELECT model_id, model_name, count(miss) AS n, round(avg(miss * miss), 4) AS mse,
           round(sqrt(avg(miss * miss)), 4) AS rmse, round(avg(abs(miss)), 4) AS mae,
           round(1 - avg(miss * miss) / nullif(var_pop(mpg), 0), 4) AS r2
    FROM linear_models LEFT JOIN ({_RESIDUALS}) USING (model_id) GROUP BY model_id, model_name
)
"""

DIAGNOSTIC_POINTS = f"""
SELECT model_id, row_id, mpg AS actual, predicted, round(sqrt(avg(miss * miss) OVER model), 4) AS rmse,
       round(1 - avg(miss * miss) OVER model / nullif(var_pop(mpg) OVER model, 0), 4) AS r2,
       min(least(mpg, predicted)) OVER model - 1 AS axis_lo, max(greatest(mpg, predicted)) OVER model + 1 AS axis_hi
FROM ({_RESIDUALS}) JOIN ({CAR_SPLITS}) USING (row_id) WHERE split = 'test' WINDOW model AS (PARTITION BY model_id)
"""
