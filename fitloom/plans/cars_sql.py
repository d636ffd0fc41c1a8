"""DuckDB reference queries for the car table jobs."""


def _parse_double_sql(expr: str) -> str:
    cast_expr = f"try_cast(trim({expr}) AS DOUBLE)"
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def _parse_int_sql(expr: str) -> str:
    return f"CASE WHEN {_parse_double_sql(expr)} % 1 = 0 THEN try_cast({_parse_double_sql(expr)} AS INTEGER) END"


TYPED_TARGETS = f"SELECT row_id, {_parse_double_sql('mpg')} AS mpg FROM car_targets"

TYPED_FEATURES = f"""
SELECT row_id, cylinders, {_parse_double_sql("displacement")} AS displacement, {_parse_double_sql("horsepower")} AS horsepower,
       {_parse_double_sql("weight")} AS weight, {_parse_double_sql("acceleration")} AS acceleration, model_year, origin
FROM car_features
"""

TYPED_CARS = f"""
SELECT row_id, mpg, cylinders, displacement, horsepower, weight, acceleration, model_year, origin,
       nullif(car_name, '?') AS car_name
FROM ({TYPED_TARGETS}) FULL JOIN ({TYPED_FEATURES}) USING (row_id) FULL JOIN car_names USING (row_id)
"""

REGIONS = "SELECT * FROM (VALUES (1, 'American'), (2, 'European'), (3, 'Asian')) regions(origin, origin_name)"

CELL_COUNTS = f"""
WITH cells AS (
    SELECT 'mpg' AS column_name, mpg AS cell FROM car_targets
    UNION ALL SELECT 'displacement', displacement FROM car_features
    UNION ALL SELECT 'horsepower', horsepower FROM car_features
    UNION ALL SELECT 'weight', weight FROM car_features
    UNION ALL SELECT 'acceleration', acceleration FROM car_features
)
SELECT column_name, count(*) AS n_rows, count(*) FILTER (cell IS NULL) AS n_null,
       count(*) FILTER (cell = '?') AS n_marker, count({_parse_double_sql("cell")}) AS n_number,
       count(*) FILTER (cell <> '?' AND {_parse_double_sql("cell")} IS NULL) AS n_bad
FROM cells GROUP BY column_name
"""

INCOMPLETE_CARS = f"""
SELECT row_id, car_name, model_year, horsepower FROM ({TYPED_CARS})
WHERE mpg IS NULL OR cylinders IS NULL OR displacement IS NULL OR horsepower IS NULL OR weight IS NULL
   OR acceleration IS NULL OR model_year IS NULL OR origin IS NULL OR car_name IS NULL
"""

REGIONAL_CARS = f"""
SELECT row_id, origin, origin_name, horsepower, mpg
FROM ({TYPED_CARS}) JOIN ({REGIONS}) USING (origin) WHERE horsepower IS NOT NULL
"""

_RECORD_PATTERN = ",".join(['("(?:[^"]|"")*"|[^,"]*)'] * 9)

PARSED_FEED = f"""
WITH checked AS (
    SELECT DISTINCT *, CASE WHEN row_id IS NULL THEN 'no_id'
                            WHEN regexp_full_match(csv_line, '{_RECORD_PATTERN}') THEN 'ok'
                            ELSE 'malformed' END AS status
    FROM car_feed
), cut AS (
    SELECT *, regexp_extract(CASE WHEN status = 'ok' THEN csv_line END, '^{_RECORD_PATTERN}$',
                             ['a', 'b', 'c', 'd', 'e', 'f', 'g', 'h', 'i']) AS raw
    FROM checked
), unquoted AS (
    SELECT *, [CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
               FOR field IN [raw.a, raw.b, raw.c, raw.d, raw.e, raw.f, raw.g, raw.h, raw.i]] AS cells
    FROM cut
)
SELECT message_id, row_id, sent_at, status, {_parse_double_sql("cells[1]")} AS mpg, {_parse_int_sql("cells[2]")} AS cylinders,
       {_parse_double_sql("cells[3]")} AS displacement, {_parse_double_sql("cells[4]")} AS horsepower, {_parse_double_sql("cells[5]")} AS weight,
       {_parse_double_sql("cells[6]")} AS acceleration, {_parse_int_sql("cells[7]")} AS model_year, {_parse_int_sql("cells[8]")} AS origin,
       nullif(nullif(cells[9], ''), '?') AS car_name
FROM unquoted
"""

LATEST_MESSAGES = f"""
SELECT * FROM ({PARSED_FEED}) WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY sent_at DESC, message_id DESC) = 1
"""

MERGED_CARS = f"""
WITH newest AS (SELECT * EXCLUDE (sent_at, status) FROM ({LATEST_MESSAGES}))
SELECT * FROM ({TYPED_CARS}) ANTI JOIN newest USING (row_id) UNION ALL BY NAME SELECT * FROM newest
"""
