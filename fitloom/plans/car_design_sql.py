"""DuckDB reference queries for the car preprocessing jobs."""

from fitloom.functions.draws_sql import draw
from fitloom.plans.car_design import INPUT_COLUMNS
from fitloom.plans.cars import NUMERIC_FEATURES
from fitloom.plans.cars_sql import TYPED_FEATURES, TYPED_TARGETS

CAR_SPLITS = f"""
WITH outer_cut AS (
    SELECT row_id, row_number() OVER (ORDER BY {draw(1, "'test'")}, row_id) <= (count(*) OVER () + 4) // 5 AS is_test
    FROM ({TYPED_TARGETS}) WHERE mpg IS NOT NULL
)
SELECT row_id, CASE WHEN is_test THEN 'test'
                    WHEN row_number() OVER (PARTITION BY is_test ORDER BY {draw(1, "'val'")}, row_id)
                         <= (count(*) OVER (PARTITION BY is_test) + 4) // 5 THEN 'val'
                    ELSE 'train' END AS split
FROM outer_cut
"""

SPLIT_SIZES = f"SELECT split, count(*) AS n FROM ({CAR_SPLITS}) GROUP BY split"

ORIGIN_INDICATORS = """
SELECT row_id, 'origin_' || code AS feature, (origin IS NOT DISTINCT FROM code)::INTEGER AS indicator
FROM car_features, (SELECT DISTINCT origin AS code FROM car_features)
WHERE code > (SELECT min(origin) FROM car_features)
"""

_IMPUTED_COLUMNS = ", ".join(
    f"coalesce({name}::DOUBLE, median({name}::DOUBLE) FILTER (split <> 'test') OVER (), 0) AS {name}"
    for name in NUMERIC_FEATURES
)

_IMPUTED_CARS = f"""
SELECT row_id, split, mpg, origin, {_IMPUTED_COLUMNS},
       ({len(NUMERIC_FEATURES)} - list_count([{", ".join(f"features.{name}" for name in NUMERIC_FEATURES)}]))::INTEGER AS n_filled
FROM ({CAR_SPLITS}) JOIN ({TYPED_TARGETS}) USING (row_id) LEFT JOIN ({TYPED_FEATURES}) features USING (row_id)
"""

MEDIAN_IMPUTED_CARS = f"SELECT * EXCLUDE (mpg, origin) FROM ({_IMPUTED_CARS})"

_SCALED_COLUMNS = ", ".join(
    f"({name} - avg({name}) FILTER (fitted) OVER same)"
    f" / coalesce(nullif(stddev_pop({name}) FILTER (fitted) OVER same, 0), 1) AS {name}"
    for name in INPUT_COLUMNS
)

DESIGN_MATRIX = f"""
WITH encoded AS (
    SELECT *, if(origin = 2, 1, 0) AS origin_2, if(origin = 3, 1, 0) AS origin_3 FROM ({_IMPUTED_CARS})
), stacked AS (
    SELECT 'tuning' AS scaling, split = 'train' AS fitted, * FROM encoded WHERE split <> 'test'
    UNION ALL SELECT 'final', split <> 'test', * FROM encoded
)
SELECT scaling, row_id, split, mpg, {_SCALED_COLUMNS} FROM stacked WINDOW same AS (PARTITION BY scaling)
"""
