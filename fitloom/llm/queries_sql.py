"""DuckDB reference queries for the jobs in ``queries`` that SQL can express. The tests compare their results."""

_WORDS = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_ALPHANUMERIC_WORDS = r"regexp_extract_all({}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_TEXT = "coalesce(text, '')"
_LOWER_TEXT = (
    f"translate({_TEXT}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def _posexplode_sql(table: str, key: str, list_expr: str) -> str:
    """Build SQL that explodes a list into one row per element, with its zero-based position and the list size."""
    return f"""
    SELECT {key}, len(items) AS size, generate_subscripts(items, 1) - 1 AS place, unnest(items) AS item
    FROM (SELECT {key}, {list_expr} AS items FROM {table})"""


def _forward_window_sql(key: str, length: int) -> str:
    return f"(PARTITION BY {key} ORDER BY place ROWS BETWEEN CURRENT ROW AND {length - 1} FOLLOWING)"


BENCHMARK_HITS = f"""
WITH words AS ({_posexplode_sql("documents", "doc_id", _ALPHANUMERIC_WORDS.format(_LOWER_TEXT))}),
item_words AS ({_posexplode_sql("benchmark", "item_id", _ALPHANUMERIC_WORDS.format(_LOWER_TEXT))}),
phrases AS (
    SELECT item_id, list(item) OVER {_forward_window_sql("item_id", 10)} AS phrase
    FROM item_words QUALIFY len(phrase) = least(size, 10)
),
ahead AS (SELECT doc_id, place, list(item) OVER {_forward_window_sql("doc_id", 10)} AS next_words FROM words),
passages AS (
    SELECT doc_id, place, next_words[:size] AS phrase FROM ahead, (SELECT DISTINCT len(phrase) AS size FROM phrases)
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item_id, unnest(range(place, place + len(phrase))) AS hit
    FROM passages JOIN phrases USING (phrase)
),
totals AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len({_ALPHANUMERIC_WORDS.format(_LOWER_TEXT)}) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(item_ids, '')) AS items_sha256,
       totals.n_hit IS NOT NULL AS contaminated
FROM documents LEFT JOIN totals USING (doc_id)
"""

TEXTS_WITHOUT_LATER_RUNS = rf"""
WITH lines AS ({_posexplode_sql("documents", "doc_id", "string_split(text, chr(10))")}),
filled AS (SELECT doc_id, place, regexp_replace(item, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g') AS line FROM lines),
following AS (
    SELECT doc_id, place, list(line) OVER ahead AS next_lines, list(place) OVER ahead AS next_places
    FROM filled WHERE line != '' WINDOW ahead AS {_forward_window_sql("doc_id", 3)}
),
runs AS (
    SELECT doc_id, place, next_lines[:length] AS run, next_places[length] AS last_place
    FROM (SELECT *, generate_subscripts(next_lines, 1) AS length FROM following)
    WHERE length = 3 OR len({_WORDS.format("array_to_string(run, ' ')")}) >= 50
),
later AS (FROM runs QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1),
removed AS (SELECT doc_id, unnest(range(place, last_place + 1)) AS place FROM later),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(item, chr(10) ORDER BY place) AS rest
    FROM lines ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, coalesce(len(string_split(text, chr(10))), 0) AS n_lines, n_lines - coalesce(n_kept, 0) AS n_removed,
       CASE WHEN text IS NOT NULL THEN coalesce(rest, '') END AS text
FROM documents LEFT JOIN kept USING (doc_id)
"""

SHINGLE_COMPONENTS = f"""
WITH RECURSIVE words AS ({_posexplode_sql("documents", "doc_id", _WORDS.format(_LOWER_TEXT))}),
shingles AS (
    SELECT DISTINCT doc_id, list(item) OVER {_forward_window_sql("doc_id", 3)} AS shingle
    FROM words QUALIFY len(shingle) = least(size, 3)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM sized one JOIN sized other ON one.shingle = other.shingle AND one.doc_id != other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION SELECT reached.doc_id, partner FROM reached JOIN links ON member = links.doc_id
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
       min(member) AS component_id, (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached GROUP BY doc_id
"""

PAYLOAD_RECORDS = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
described AS (
    SELECT page_id, strlen(payload) AS payload_bytes, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           nullif(max(page_id) OVER (PARTITION BY payload), page_id) AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[digit + 1 : digit + 5])::INT + 1]
           FOR digit IN range(0, 160, 5)
       ], '') AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM described
"""

WORDS_OUTSIDE_REPEATS = f"""
WITH words AS ({_posexplode_sql("documents", "doc_id", _WORDS.format(_TEXT))}),
passages AS (
    SELECT doc_id, place, string_agg(item, ' ') OVER {_forward_window_sql("doc_id", 35)} AS passage
    FROM words QUALIFY place + 35 <= size
),
repeated AS (FROM passages QUALIFY count(*) OVER (PARTITION BY passage) > 1),
removed AS (SELECT doc_id, unnest(range(place, place + 35)) AS place FROM repeated),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(item, ' ' ORDER BY place) AS rest
    FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len({_WORDS.format(_TEXT)}) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM documents LEFT JOIN kept USING (doc_id)
"""
