"""DuckDB reference queries for the photo jobs."""

from fitloom.functions.draws_sql import draw

_PHOTOS_WITH_STATUS = """
SELECT *, if(starts_with(batch_name, 'test_batch'), 'test', 'train') AS subset,
       CASE WHEN pixels IS NULL THEN 'no_pixels'
            WHEN len(pixels) <> 3072 THEN 'bad_length'
            WHEN list_count(pixels) < 3072 OR list_min(pixels) < 0 OR list_max(pixels) > 255 THEN 'bad_value'
            WHEN label IS NULL THEN 'no_label'
            WHEN label NOT BETWEEN 0 AND 9 THEN 'bad_label'
            ELSE 'ok' END AS status
FROM photos
"""

INTACT_PHOTOS = f"SELECT * FROM ({_PHOTOS_WITH_STATUS}) WHERE status IN ('ok', 'no_label', 'bad_label')"

PHOTO_STATUSES = f"SELECT row_id, subset, status FROM ({_PHOTOS_WITH_STATUS})"

CHANNEL_MOMENTS = f"""
WITH brightness AS (
    SELECT unnest(range(3072)) // 1024 AS plane, unnest(pixels) / 255 AS value
    FROM ({INTACT_PHOTOS}) WHERE subset = 'train'
)
SELECT plane::INTEGER AS channel, count(value) AS n_values, avg(value) AS mean, stddev_pop(value) AS std
FROM range(3) planes(plane) LEFT JOIN brightness USING (plane) GROUP BY plane
"""

SPLITS_BY_CLASS = f"""
WITH usable AS (SELECT row_id, label, subset FROM ({_PHOTOS_WITH_STATUS}) WHERE status = 'ok'),
sizes AS (
    SELECT label, count(*) AS c, sum(count(*)) OVER () AS n FROM usable WHERE subset = 'train' GROUP BY label
), shares AS (SELECT label, (n + 9) // 10 AS v, v * c // n AS sure, v * c % n AS remainder FROM sizes),
quotas AS (
    SELECT label,
           sure + if(row_number() OVER (ORDER BY remainder DESC, label) <= v - sum(sure) OVER (), 1, 0) AS quota
    FROM shares
)
SELECT row_id, label,
       CASE WHEN subset = 'test' THEN 'test'
            WHEN row_number() OVER (PARTITION BY subset, label ORDER BY {draw(42, "'val'")}, row_id) <= quota THEN 'val'
            ELSE 'train' END AS split
FROM usable LEFT JOIN quotas USING (label)
"""

SPLITS_BY_POSITION = f"""
SELECT row_id, position, CASE WHEN subset = 'test' THEN 'test'
                              WHEN position < 49 * n // 50 THEN 'train' ELSE 'val' END AS split
FROM (
    SELECT row_id, subset, row_number() OVER (PARTITION BY subset ORDER BY row_id) - 1 AS position,
           count(*) OVER (PARTITION BY subset) AS n
    FROM ({_PHOTOS_WITH_STATUS}) WHERE status = 'ok'
)
"""

EPOCH_BATCHES = f"""
WITH dealt AS (
    SELECT row_id, split, unnest(if(split = 'test', [0], [1, 2, 3, 4, 5])) AS epoch
    FROM ({SPLITS_BY_POSITION}) WHERE split <> 'val'
)
SELECT *, position // 64 AS batch_id
FROM (
    SELECT epoch, row_id, split, row_number() OVER (
        PARTITION BY epoch ORDER BY if(epoch = 0, 0, {draw(42, "'order:' || epoch")}), row_id
    ) - 1 AS position
    FROM dealt
)
"""

EXPORT_MANIFEST = f"""
SELECT epoch, batch_id, count(*)::INTEGER AS n_images, 3072 * count(*) AS n_values,
       list(row_id ORDER BY position) AS row_ids, list(label ORDER BY position) AS labels
FROM ({EPOCH_BATCHES}) JOIN photos USING (row_id) WHERE split = 'train' GROUP BY epoch, batch_id
"""

UNIT_RANGE_PHOTOS = f"""
SELECT row_id, label, [(p::DOUBLE / 255)::FLOAT FOR p IN pixels] AS inputs FROM ({INTACT_PHOTOS})
"""

NORMALIZED_PHOTOS = f"""
SELECT row_id, label, list_transform(pixels, lambda p, i: (
    (p::DOUBLE / 255 - [0.4914, 0.4822, 0.4465][(i - 1) // 1024 + 1]) / [0.2023, 0.1994, 0.2010][(i - 1) // 1024 + 1]
)::FLOAT) AS inputs
FROM ({INTACT_PHOTOS})
"""
