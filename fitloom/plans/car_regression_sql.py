"""DuckDB reference queries for the car k-NN jobs, using brute-force pairwise distances."""

from fitloom.plans.car_design import INPUT_COLUMNS
from fitloom.plans.car_design_sql import DESIGN_MATRIX

_SQUARED_DISTANCE = " + ".join(
    f"(asker.{name} - other.{name}) * (asker.{name} - other.{name})"
    for name in INPUT_COLUMNS
)


def _neighbors_sql(scaling: str, join_condition: str, k: int) -> str:
    return f"""
    WITH design AS MATERIALIZED (SELECT * FROM ({DESIGN_MATRIX}) WHERE scaling = '{scaling}')
    SELECT asker.row_id, asker.split, asker.mpg, other.row_id AS neighbor_id, other.mpg AS neighbor_mpg,
           {_SQUARED_DISTANCE} AS squared,
           row_number() OVER (PARTITION BY asker.row_id ORDER BY round(squared, 9), other.row_id)::INTEGER AS rank
    FROM design asker, design other WHERE {join_condition} QUALIFY rank <= {k}
    """


NEAREST_TRAINING_CARS = f"""
SELECT row_id AS query_id, rank, neighbor_id, sqrt(squared) AS distance
FROM ({_neighbors_sql("tuning", "other.split = 'train'", 5)})
"""

NEIGHBOR_PREDICTIONS = f"""
SELECT row_id, mpg AS actual, avg(neighbor_mpg) AS predicted
FROM ({_neighbors_sql("final", "asker.split = 'test' AND other.split <> 'test'", 5)}) GROUP BY row_id, mpg
"""

NEIGHBOR_COUNT_CURVE = f"""
WITH predicted AS (
    SELECT k, split, mpg, mpg - avg(neighbor_mpg) AS miss
    FROM ({_neighbors_sql("tuning", "other.split = 'train'", 30)}) JOIN range(1, 31) counts(k) ON rank <= k
    GROUP BY k, split, row_id, mpg
), scores AS (
    SELECT k, split, round(sqrt(avg(miss * miss)), 4) AS rmse,
           round(1 - avg(miss * miss) / nullif(var_pop(mpg), 0), 4) AS r2
    FROM predicted GROUP BY k, split
)
SELECT k::INTEGER AS k, train.rmse AS train_rmse, val.rmse AS val_rmse, train.r2 AS train_r2, val.r2 AS val_r2,
       round(val.rmse - train.rmse, 4) AS gap, row_number() OVER (ORDER BY val.rmse, k) = 1 AS best
FROM scores train JOIN scores val USING (k) WHERE train.split = 'train' AND val.split = 'val'
"""
