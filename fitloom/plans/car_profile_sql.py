"""DuckDB reference queries for the car profiling jobs."""

from fitloom.plans.cars_sql import INCOMPLETE_CARS, REGIONS, TYPED_CARS, TYPED_TARGETS

_UNPIVOTED_FEATURES = f"""
SELECT row_id, origin, mpg AS y, unnest(range(7)) AS place,
       unnest(['cylinders', 'displacement', 'horsepower', 'weight', 'acceleration', 'model_year', 'origin']) AS feature,
       unnest([cylinders, displacement, horsepower, weight, acceleration, model_year, origin]) AS x
FROM ({TYPED_CARS})
"""

_PEARSON = "CASE WHEN isfinite(corr(x, y)) THEN corr(x, y) END"

COLUMN_SUMMARIES = f"""
SELECT column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM (SELECT feature AS column_name, x FROM ({_UNPIVOTED_FEATURES}) UNION ALL SELECT 'mpg', mpg FROM ({TYPED_TARGETS}))
GROUP BY column_name
"""

TARGET_HISTOGRAM = f"""
WITH known AS (SELECT mpg FROM ({TYPED_TARGETS}) WHERE mpg IS NOT NULL),
bounds AS (
    SELECT min(mpg) - if(min(mpg) = max(mpg), 0.5, 0) AS a, max(mpg) + if(min(mpg) = max(mpg), 0.5, 0) AS b
    FROM known HAVING count(*) > 0
), placed AS (SELECT least(floor((mpg - a) / (b - a) * 15), 14) AS place FROM known, bounds)
SELECT bin::INTEGER AS bin, a + bin * (b - a) / 15 AS lo, a + (bin + 1) * (b - a) / 15 AS hi,
       (SELECT count(*) FROM placed WHERE place = bin) AS n
FROM bounds, range(15) bins(bin)
"""

TARGET_DENSITY = f"""
WITH known AS (SELECT mpg FROM ({TYPED_TARGETS}) WHERE mpg IS NOT NULL),
shape AS (
    SELECT count(*) AS n, min(mpg) AS a, max(mpg) AS b, stddev_samp(mpg) * pow(count(*), -0.2) AS bandwidth
    FROM known HAVING min(mpg) < max(mpg)
), grid AS (SELECT *, a + step * (b - a) / 199 AS x FROM shape, range(200) steps(step))
SELECT step::INTEGER AS point, x,
       avg(exp(-pow((x - mpg) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density,
       density * any_value(n * (b - a) / 15) AS height
FROM grid, known GROUP BY step, x
"""

TARGET_CORRELATIONS = f"""
SELECT *, row_number() OVER (ORDER BY round(r, 9) DESC NULLS LAST, feature)::INTEGER AS rank
FROM (SELECT feature, count(x + y) AS n, {_PEARSON} AS r FROM ({_UNPIVOTED_FEATURES}) GROUP BY feature)
"""

FEATURE_CORRELATIONS = f"""
WITH cells AS ({_UNPIVOTED_FEATURES}),
pairs AS (
    SELECT later.feature AS feature_a, earlier.feature AS feature_b, later.x, earlier.x AS y
    FROM cells later JOIN cells earlier ON later.row_id = earlier.row_id AND later.place > earlier.place
)
SELECT feature_a, feature_b, count(x + y) AS n, {_PEARSON} AS r FROM pairs GROUP BY feature_a, feature_b
"""

REGIONAL_CORRELATIONS = f"""
WITH cells AS (SELECT * FROM ({_UNPIVOTED_FEATURES}) WHERE feature <> 'origin'),
wanted AS (SELECT * FROM ({REGIONS}), (SELECT DISTINCT feature FROM cells))
SELECT *, row_number() OVER (PARTITION BY origin ORDER BY round(r, 9) DESC NULLS LAST, feature)::INTEGER AS rank
FROM (
    SELECT origin, origin_name, feature, count(row_id) AS n_cars, {_PEARSON} AS r
    FROM wanted LEFT JOIN cells USING (origin, feature) GROUP BY origin, origin_name, feature
)
"""

TREND_LINES = f"""
WITH lines AS (
    SELECT feature, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, {_PEARSON} AS r,
           min(x) AS a, max(x) AS b
    FROM ({_UNPIVOTED_FEATURES}) GROUP BY feature HAVING count(DISTINCT x) FILTER (y IS NOT NULL) > 1
)
SELECT feature, step::INTEGER AS point, a + step * (b - a) / 199 AS x, intercept + slope * x AS y, slope, intercept, r
FROM lines, range(200) steps(step)
"""

REPORT_SIZES = f"""
SELECT 'car_missing_rows' AS report, count(*) AS n_rows, 4 AS n_columns FROM ({INCOMPLETE_CARS})
UNION ALL SELECT 'car_describe', count(*), 9 FROM ({COLUMN_SUMMARIES})
UNION ALL SELECT 'mpg_histogram', count(*), 4 FROM ({TARGET_HISTOGRAM})
UNION ALL SELECT 'mpg_density', count(*), 4 FROM ({TARGET_DENSITY})
UNION ALL SELECT 'mpg_correlations', count(*), 4 FROM ({TARGET_CORRELATIONS})
UNION ALL SELECT 'feature_correlations', count(*), 4 FROM ({FEATURE_CORRELATIONS})
UNION ALL SELECT 'origin_correlations', count(*), 6 FROM ({REGIONAL_CORRELATIONS})
UNION ALL SELECT 'feature_trend_lines', count(*), 7 FROM ({TREND_LINES})
"""
