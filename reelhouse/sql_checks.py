"""What each query returns, stated in SQL over the five tables as views.

The statements are written for DuckDB, in the most direct form rather than
the scalable one: the insert's NULL rule is a ``NOT EXISTS`` with the
wildcard spelled out, the refresh picks its row with a window over every
qualifying pair. Tests run them next to the Spark queries and compare the
results. Queries whose result is an estimate or not fixed have no statement.
Statements that depend on the load date use ``current_date``.
"""

from __future__ import annotations

START = "https://starships.catalogue.test/api/starships/?page=1"

# Final responses, the walk over the catalogue pages and the ships they list.
CATALOGUE_CTES = f"""
latest_pages AS (
  SELECT url, attempt, status, body, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY attempt DESC) AS rn FROM ship_pages) WHERE rn = 1),
latest_docs AS (
  SELECT url, attempt, status, body, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY attempt DESC) AS rn FROM film_docs) WHERE rn = 1),
walk(position, url) AS (
  SELECT 1, '{START}'
  UNION ALL
  SELECT w.position + 1, json_extract_string(p.body, '$.next')
  FROM walk w JOIN latest_pages p ON p.url = w.url
  WHERE p.status = 200 AND json_extract_string(p.body, '$.next') IS NOT NULL),
pages_reached AS (
  SELECT CAST(w.position AS INTEGER) AS position, w.url, json_extract_string(p.body, '$.next') AS next_url,
         CAST(json_array_length(p.body, '$.results') AS INTEGER) AS n_ships, p.body
  FROM walk w JOIN latest_pages p ON p.url = w.url),
items AS (
  SELECT r.position AS page_position, CAST(t.i + 1 AS INTEGER) AS item_position,
         json_extract(r.body, '$.results[' || t.i || ']') AS e
  FROM pages_reached r, range(r.n_ships) t(i)),
ships AS (
  SELECT page_position, item_position, json_extract_string(e, '$.name') AS name,
         CASE WHEN json_type(e, '$.films') = 'NULL' THEN NULL ELSE json_extract_string(e, '$.films[*]') END AS films,
         json_extract_string(e, '$.url') AS ship_url
  FROM items),
posters AS (SELECT DISTINCT poster_content FROM poster_sales),
sold AS (
  SELECT s.page_position, s.item_position, s.name, s.films FROM ships s
  WHERE EXISTS (SELECT 1 FROM posters p WHERE p.poster_content IS NOT DISTINCT FROM s.name)),
pairs AS (SELECT name AS ship_names, unnest(films) AS film_url FROM sold),
urls AS (SELECT DISTINCT film_url FROM pairs),
lookup AS (
  SELECT u.film_url, CASE WHEN json_valid(d.body) THEN json_extract_string(d.body, '$.title') END AS film_name,
         CASE WHEN json_valid(d.body) THEN json_extract_string(d.body, '$.release_date') END AS release_date
  FROM urls u JOIN latest_docs d ON d.url = u.film_url),
films AS (SELECT p.film_url, p.ship_names, l.release_date, l.film_name FROM pairs p JOIN lookup l ON l.film_url = p.film_url),
ok_docs AS (
  SELECT url, CASE WHEN json_valid(body) THEN json_extract_string(body, '$.title') END AS title,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.release_date') END AS release_date
  FROM latest_docs WHERE status = 200 AND json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT')
"""

# The extract, the stage and the batch the merge loads.
STAGE_CTES = """
extract AS (
  SELECT DISTINCT poster_content, price, sales_rep, promo_code, cust_id, "timestamp" AS source_timestamp FROM poster_sales),
stage AS (
  SELECT f.film_url, e.poster_content AS ship_names, f.release_date, f.film_name,
         e.price, e.sales_rep, e.promo_code, e.cust_id, e.source_timestamp
  FROM extract e LEFT JOIN films f ON e.poster_content IS NOT DISTINCT FROM f.ship_names),
batch AS (
  SELECT film_name, CAST(release_date AS DATE) AS date_filmed, ship_names AS poster_content,
         price, sales_rep, promo_code, cust_id, source_timestamp
  FROM stage WHERE film_url IS NOT NULL)
"""

# The merge: insert, date correction and refresh, each row flagged with what happened to it.
MERGE_CTES = """
new_rows AS (
  SELECT b.* FROM batch b WHERE NOT EXISTS (
    SELECT 1 FROM film_sales_dw t
    WHERE (t.film_name IS NULL OR b.film_name IS NULL OR t.film_name = b.film_name)
      AND (t.poster_content IS NULL OR b.poster_content IS NULL OR t.poster_content = b.poster_content)
      AND (t.cust_id IS NULL OR b.cust_id IS NULL OR t.cust_id = b.cust_id))),
inserted AS (
  SELECT film_name, date_filmed, poster_content, price, sales_rep, promo_code, "timestamp", cust_id, source_timestamp,
         false AS was_inserted FROM film_sales_dw
  UNION ALL
  SELECT film_name, date_filmed, poster_content, price, sales_rep, promo_code, current_date, cust_id, source_timestamp,
         true FROM new_rows),
film_dates AS (SELECT DISTINCT date_filmed AS release_date, film_name FROM batch),
dated AS MATERIALIZED (
  SELECT i.film_name, COALESCE(x.nd, i.date_filmed) AS date_filmed, i.poster_content, i.price, i.sales_rep,
         i.promo_code, CASE WHEN x.nd IS NOT NULL THEN current_date ELSE i."timestamp" END AS "timestamp",
         i.cust_id, i.source_timestamp, i.was_inserted, x.nd IS NOT NULL AS was_dated,
         row_number() OVER () AS rid
  FROM inserted i LEFT JOIN LATERAL (
    SELECT max(fd.release_date) AS nd FROM film_dates fd
    WHERE fd.film_name = i.film_name AND fd.release_date IS NOT NULL AND i.date_filmed IS NOT NULL
      AND fd.release_date <> i.date_filmed) x ON true),
candidates AS MATERIALIZED (
  SELECT d.rid, b.source_timestamp AS v, b.price AS p, b.sales_rep AS r, b.promo_code AS c,
         row_number() OVER (PARTITION BY d.rid ORDER BY b.source_timestamp DESC, b.price DESC NULLS LAST,
                            b.sales_rep DESC NULLS LAST, b.promo_code DESC NULLS LAST) AS rn
  FROM dated d JOIN batch b
    ON b.film_name = d.film_name AND b.poster_content = d.poster_content AND b.cust_id = d.cust_id
  WHERE b.source_timestamp IS NOT NULL AND d.source_timestamp IS NOT NULL AND b.source_timestamp <> d.source_timestamp),
merged AS (
  SELECT d.film_name, d.date_filmed, d.poster_content,
         CASE WHEN c.rid IS NULL THEN d.price ELSE c.p END AS price,
         CASE WHEN c.rid IS NULL THEN d.sales_rep ELSE c.r END AS sales_rep,
         CASE WHEN c.rid IS NULL THEN d.promo_code ELSE c.c END AS promo_code,
         CASE WHEN c.rid IS NULL THEN d."timestamp" ELSE current_date END AS "timestamp",
         d.cust_id,
         CASE WHEN c.rid IS NULL THEN d.source_timestamp ELSE c.v END AS source_timestamp,
         d.was_inserted, d.was_dated, c.rid IS NOT NULL AS was_refreshed
  FROM dated d LEFT JOIN candidates c ON c.rid = d.rid AND c.rn = 1)
"""

WAREHOUSE_COLUMNS = 'film_name, date_filmed, poster_content, price, sales_rep, promo_code, "timestamp", cust_id, source_timestamp'


def _with(*parts: str) -> str:
    return "WITH RECURSIVE " + ",\n".join(p.strip() for p in parts)


_CAT = _with(CATALOGUE_CTES)
_STAGE = _with(CATALOGUE_CTES, STAGE_CTES)
_MERGE = _with(CATALOGUE_CTES, STAGE_CTES, MERGE_CTES)

FILM_SUMMARY_SQL = """
SELECT film_name, date_filmed, count(*) AS n_rows, count(DISTINCT cust_id) AS n_customers,
       count(DISTINCT poster_content) AS n_posters, avg(CAST(price AS DOUBLE)) AS avg_price,
       min(source_timestamp) AS first_sale, max(source_timestamp) AS last_sale
FROM film_sales_dw GROUP BY film_name, date_filmed
"""

POSTER_FILM_SUMMARY_SQL = """
SELECT poster_content, count(DISTINCT film_name) AS n_films, count(DISTINCT cust_id) AS n_customers,
       count(*) AS n_rows, min(price) AS min_price, max(price) AS max_price, max(source_timestamp) AS last_sale
FROM film_sales_dw GROUP BY poster_content
"""

RELEASE_YEAR_SUMMARY_SQL = """
SELECT CAST(year(date_filmed) AS INTEGER) AS release_year, count(DISTINCT film_name) AS n_films, count(*) AS n_rows,
       count(DISTINCT cust_id) AS n_customers, avg(CAST(price AS DOUBLE)) AS avg_price
FROM film_sales_dw WHERE date_filmed IS NOT NULL GROUP BY 1
"""

RELEASE_DATE_PRICE_CORRELATION_SQL = """
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(CAST(year(date_filmed) AS DOUBLE)) > 0 AND var_pop(CAST(price AS DOUBLE)) > 0
            THEN corr(CAST(year(date_filmed) AS DOUBLE), CAST(price AS DOUBLE)) END AS pearson_r
FROM film_sales_dw WHERE date_filmed IS NOT NULL AND price IS NOT NULL
"""

LATEST_RESPONSES_SQL = """
SELECT source_table, url, attempt, status, body, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY source_table, url ORDER BY attempt DESC) AS rn FROM (
    SELECT 'ship_pages' AS source_table, * FROM ship_pages UNION ALL SELECT 'film_docs', * FROM film_docs))
WHERE rn = 1
"""

CHECK_RESPONSES_SQL = f"""
SELECT source_table, url, attempt, status FROM ({LATEST_RESPONSES_SQL}) WHERE status IS NULL OR status <> 200
"""

PAGED_JSON_SCAN_SQL = _CAT + "\nSELECT position, url, next_url, n_ships FROM pages_reached"
JSON_FIELDS_SQL = _CAT + "\nSELECT page_position, item_position, name, films, ship_url FROM ships"
SEMI_JOIN_SOLD_SQL = _CAT + "\nSELECT page_position, item_position, name, films FROM sold"
UNNEST_PAIRS_SQL = _CAT + "\nSELECT ship_names, film_url FROM pairs"
DISTINCT_URLS_SQL = _CAT + "\nSELECT film_url FROM urls"
URL_LOOKUP_SQL = _CAT + "\nSELECT film_url, film_name, release_date FROM lookup"
OUTER_JOIN_FILMS_SQL = _CAT + "\nSELECT film_url, ship_names, release_date, film_name FROM films"
OUTER_JOIN_SALES_SQL = _STAGE + "\nSELECT * FROM stage"
STAGE_OVERWRITE_SQL = OUTER_JOIN_SALES_SQL
RELEVANT_SALES_SQL = _STAGE + "\nSELECT * FROM batch"
CHECK_NON_EMPTY_SQL = _CAT + "\nSELECT count(*) AS n FROM pairs HAVING count(*) = 0"
CHECK_PAGE_LINKS_SQL = _CAT + """
SELECT position, url, next_url FROM pages_reached
WHERE (next_url IS NOT NULL AND next_url IS DISTINCT FROM
         'https://starships.catalogue.test/api/starships/?page='
         || CAST(CAST(regexp_extract(url, '[?&]page=([0-9]+)$', 1) AS BIGINT) + 1 AS VARCHAR))
   OR url <> 'https://starships.catalogue.test/api/starships/?page=' || CAST(position AS VARCHAR)
"""

TABLE_SCAN_SQL = f"SELECT {WAREHOUSE_COLUMNS} FROM film_sales_dw"
PRIVACY_PROJECTION_SQL = 'SELECT poster_content, price, sales_rep, promo_code, cust_id, "timestamp" AS source_timestamp FROM poster_sales'
DISTINCT_EXTRACT_SQL = f"SELECT DISTINCT * FROM ({PRIVACY_PROJECTION_SQL})"
STREAMING_EXTRACT_SQL = DISTINCT_EXTRACT_SQL
DISTINCT_KEYS_SQL = "SELECT DISTINCT poster_content FROM poster_sales"
ROW_COUNT_SQL = "SELECT count(*) AS n FROM poster_sales"

NOT_IN_COMPOSITE_SQL = _MERGE + "\nSELECT * FROM new_rows"
INSERT_NEW_SQL = _MERGE + f"\nSELECT {WAREHOUSE_COLUMNS} FROM inserted"
DISTINCT_FILM_DATES_SQL = _MERGE + "\nSELECT release_date, film_name FROM film_dates"
CORRECT_FILM_DATE_SQL = _MERGE + f"\nSELECT {WAREHOUSE_COLUMNS} FROM dated"
REFRESH_ON_VERSION_SQL = _MERGE + f"\nSELECT {WAREHOUSE_COLUMNS} FROM merged"
WAREHOUSE_MERGE_SQL = REFRESH_ON_VERSION_SQL
SALES_BY_FILM_LOAD_SQL = REFRESH_ON_VERSION_SQL
PUBLISH_SNAPSHOT_SQL = REFRESH_ON_VERSION_SQL
STREAMING_MERGE_SQL = REFRESH_ON_VERSION_SQL
LOAD_COUNTS_SQL = _MERGE + """
SELECT (SELECT count(*) FROM batch) AS n_stage, (SELECT count(*) FROM new_rows) AS n_inserted,
       (SELECT count(*) FROM merged WHERE was_dated) AS n_date_fixed,
       (SELECT count(*) FROM merged WHERE was_refreshed) AS n_refreshed,
       (SELECT count(*) FROM merged) AS n_final
"""
LOAD_CHANGE_LOG_SQL = _MERGE + f"""
SELECT {WAREHOUSE_COLUMNS},
       CASE WHEN was_inserted THEN 'insert' WHEN was_refreshed THEN 'refresh' ELSE 'date_fix' END AS action
FROM merged WHERE was_inserted OR was_refreshed OR was_dated
"""

CHANGED_ROWS_SQL = _STAGE + """
SELECT t.film_name, t.poster_content, t.cust_id, t.source_timestamp AS stored_version,
       b.source_timestamp AS incoming_version, t.price AS stored_price, b.price AS incoming_price
FROM film_sales_dw t JOIN batch b
  ON t.film_name = b.film_name AND t.poster_content = b.poster_content AND t.cust_id = b.cust_id
WHERE t.source_timestamp <> b.source_timestamp
"""

CHECK_NOT_NULL_SQL = _STAGE + """
SELECT s.ship_names AS poster_content, s.price, s.sales_rep, s.promo_code, s.cust_id, s.source_timestamp
FROM stage s WHERE s.film_url IS NULL AND NOT EXISTS (
  SELECT 1 FROM film_sales_dw t
  WHERE (t.film_name IS NULL OR s.film_name IS NULL OR t.film_name = s.film_name)
    AND (t.poster_content IS NULL OR s.ship_names IS NULL OR t.poster_content = s.ship_names)
    AND (t.cust_id IS NULL OR s.cust_id IS NULL OR t.cust_id = s.cust_id))
"""

CHECK_LENGTH_SQL = _CAT + """,
lengths AS (
  SELECT 'film_sales_dw' AS source_table, 'film_name' AS column_name, film_name AS value FROM film_sales_dw
  UNION ALL SELECT 'film_sales_dw', 'poster_content', poster_content FROM film_sales_dw
  UNION ALL SELECT 'film_sales_dw', 'sales_rep', sales_rep FROM film_sales_dw
  UNION ALL SELECT 'film_sales_dw', 'promo_code', promo_code FROM film_sales_dw
  UNION ALL SELECT 'film_docs', 'title', title FROM ok_docs)
SELECT source_table, column_name, value, CAST(length(rtrim(value, ' ')) AS INTEGER) AS length FROM lengths
WHERE length(rtrim(value, ' ')) > CASE column_name WHEN 'film_name' THEN 200 WHEN 'title' THEN 200
  WHEN 'poster_content' THEN 18 WHEN 'sales_rep' THEN 17 ELSE 5 END
"""

CHECK_UNIQUE_SQL = _CAT + """
SELECT 'film_register' AS source_table, film_name, count(*) AS n FROM film_register
WHERE film_name IS NOT NULL GROUP BY film_name HAVING count(*) > 1
UNION ALL
SELECT 'film_docs', title, count(*) FROM ok_docs WHERE title IS NOT NULL GROUP BY title HAVING count(*) > 1
"""

CHECK_RELEASE_DATES_SQL = _CAT + """
SELECT url, title, release_date FROM ok_docs
WHERE release_date IS NOT NULL
  AND NOT (regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           AND try_strptime(release_date, '%Y-%m-%d') IS NOT NULL)
"""

PARSE_DATE_PATTERN_SQL = _CAT + """
SELECT url, title, release_date,
       CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END AS date_value
FROM ok_docs
"""

FILM_DATE_CONFLICTS_SQL = f"""
WITH parsed AS ({PARSE_DATE_PATTERN_SQL})
SELECT title AS film_name, count(DISTINCT date_value) AS n_dates, min(date_value) AS min_date, max(date_value) AS max_date
FROM parsed WHERE title IS NOT NULL AND date_value IS NOT NULL GROUP BY title HAVING count(DISTINCT date_value) >= 2
"""

DUPLICATE_TARGET_KEYS_SQL = """
SELECT film_name, poster_content, cust_id, count(*) AS n_rows, count(DISTINCT source_timestamp) AS n_versions
FROM film_sales_dw GROUP BY film_name, poster_content, cust_id HAVING count(*) > 1
"""

VERSION_CONFLICTS_SQL = _STAGE + """
SELECT film_name, poster_content, cust_id, count(DISTINCT source_timestamp) AS n_versions,
       min(source_timestamp) AS min_version, max(source_timestamp) AS max_version,
       max(price) FILTER (WHERE source_timestamp = mv) AS chosen_price
FROM (SELECT *, max(source_timestamp) OVER (PARTITION BY film_name, poster_content, cust_id) AS mv FROM batch
      WHERE film_name IS NOT NULL AND poster_content IS NOT NULL AND cust_id IS NOT NULL AND source_timestamp IS NOT NULL)
GROUP BY film_name, poster_content, cust_id HAVING count(DISTINCT source_timestamp) >= 2
"""

STALE_FILM_DATES_SQL = _CAT + """,
doc_dates AS (
  SELECT film_name, CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                         THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END AS d
  FROM lookup),
flagged AS (
  SELECT t.film_name, t.date_filmed,
         (SELECT max(dd.d) FROM doc_dates dd WHERE dd.film_name = t.film_name AND dd.d IS NOT NULL AND dd.d <> t.date_filmed) AS document_date
  FROM film_sales_dw t WHERE t.date_filmed IS NOT NULL)
SELECT film_name, date_filmed AS stored_date, max(document_date) AS document_date, count(*) AS n_rows
FROM flagged WHERE document_date IS NOT NULL GROUP BY film_name, date_filmed
"""

ORPHAN_TARGET_ROWS_SQL = f"""
SELECT {WAREHOUSE_COLUMNS} FROM film_sales_dw t WHERE NOT EXISTS (
  SELECT 1 FROM poster_sales s
  WHERE s.poster_content IS NOT DISTINCT FROM t.poster_content AND s.cust_id IS NOT DISTINCT FROM t.cust_id)
"""

NULL_KEY_BLOCKERS_SQL = _STAGE + f"""
SELECT t.film_name, t.date_filmed, t.poster_content, t.price, t.sales_rep, t.promo_code, t."timestamp", t.cust_id,
       t.source_timestamp,
       (SELECT count(*) FROM batch b
        WHERE (t.film_name IS NULL OR b.film_name IS NULL OR t.film_name = b.film_name)
          AND (t.poster_content IS NULL OR b.poster_content IS NULL OR t.poster_content = b.poster_content)
          AND (t.cust_id IS NULL OR b.cust_id IS NULL OR t.cust_id = b.cust_id)) AS n_blocked
FROM film_sales_dw t WHERE t.poster_content IS NULL OR t.cust_id IS NULL
"""

UNMATCHED_SALES_QUARANTINE_SQL = _STAGE + """
SELECT e.*, CASE WHEN EXISTS (SELECT 1 FROM ships s WHERE s.name IS NOT DISTINCT FROM e.poster_content)
                 THEN 'no_film' ELSE 'no_ship' END AS reason
FROM extract e WHERE NOT EXISTS (
  SELECT 1 FROM ships s WHERE s.name IS NOT DISTINCT FROM e.poster_content AND len(s.films) > 0)
"""

UNMATCHED_POSTER_SUMMARY_SQL = f"""
SELECT poster_content, reason, count(*) AS n_sales, count(DISTINCT cust_id) AS n_customers
FROM ({UNMATCHED_SALES_QUARANTINE_SQL}) GROUP BY poster_content, reason
"""

CUSTOMER_RELEASE_SPAN_SQL = """
SELECT cust_id, count(*) AS n_rows, count(DISTINCT film_name) AS n_films, count(DISTINCT poster_content) AS n_posters,
       min(date_filmed) AS first_release, max(date_filmed) AS last_release
FROM film_sales_dw WHERE cust_id IS NOT NULL GROUP BY cust_id
"""

NOT_IN_SINGLE_SQL = _CAT + """
SELECT l.film_url, l.film_name, l.release_date FROM lookup l
WHERE (l.film_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM film_register r WHERE r.film_name = l.film_name)
       AND NOT EXISTS (SELECT 1 FROM film_register r WHERE r.film_name IS NULL))
   OR (l.film_name IS NULL AND NOT EXISTS (SELECT 1 FROM film_register))
"""

UPSERT_FILMS_SQL = _CAT + f""",
added AS (
  SELECT l.film_name, CAST(l.release_date AS DATE) AS d FROM lookup l
  WHERE (l.film_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM film_register r WHERE r.film_name = l.film_name)
         AND NOT EXISTS (SELECT 1 FROM film_register r WHERE r.film_name IS NULL))
     OR (l.film_name IS NULL AND NOT EXISTS (SELECT 1 FROM film_register))),
listed AS (
  SELECT film_name, date_filmed, poster_content, price, sales_rep, promo_code, "timestamp", cust_id, source_timestamp FROM film_register
  UNION ALL
  SELECT film_name, d, NULL, NULL, NULL, NULL, current_date, NULL, NULL FROM added),
doc_dates AS (SELECT DISTINCT film_name, CAST(release_date AS DATE) AS d FROM lookup WHERE release_date IS NOT NULL)
SELECT l.film_name, COALESCE(x.nd, l.date_filmed) AS date_filmed, l.poster_content, l.price, l.sales_rep, l.promo_code,
       CASE WHEN x.nd IS NOT NULL THEN current_date ELSE l."timestamp" END AS "timestamp", l.cust_id, l.source_timestamp
FROM listed l LEFT JOIN LATERAL (
  SELECT max(dd.d) AS nd FROM doc_dates dd
  WHERE dd.film_name = l.film_name AND l.date_filmed IS NOT NULL AND dd.d <> l.date_filmed) x ON true
"""
FILM_CATALOG_LOAD_SQL = UPSERT_FILMS_SQL

STREAMING_FILM_COUNTS_SQL = _CAT + """,
memberships AS (SELECT DISTINCT name AS ship_name, unnest(films) AS film_url FROM ships)
SELECT m.film_url, (SELECT max(d.title) FROM ok_docs d WHERE d.url = m.film_url) AS film_name, count(*) AS n_sales
FROM poster_sales s JOIN memberships m ON s.poster_content IS NOT DISTINCT FROM m.ship_name
GROUP BY m.film_url
"""

CHECK_JSON_KEYS_SQL = """
WITH page_attempts AS (SELECT DISTINCT url, attempt, body FROM ship_pages WHERE status = 200),
valid_pages AS (
  SELECT url, attempt, CAST(body AS JSON) AS j FROM page_attempts WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
page_items AS (
  SELECT p.url, p.attempt, json_extract(p.j, '$.results[' || t.i || ']') AS e
  FROM valid_pages p,
       range(CAST(CASE WHEN json_type(p.j, '$.results') = 'ARRAY' THEN json_array_length(p.j, '$.results') ELSE 0 END AS BIGINT)) t(i)),
lacking AS (
  SELECT DISTINCT url, attempt FROM page_items WHERE NOT json_exists(e, '$.name') OR NOT json_exists(e, '$.films')),
null_sold AS (
  SELECT DISTINCT i.url, i.attempt FROM page_items i
  WHERE json_type(i.e, '$.films') = 'NULL'
    AND EXISTS (SELECT 1 FROM poster_sales s WHERE s.poster_content IS NOT DISTINCT FROM json_extract_string(i.e, '$.name'))),
page_checks AS (
  SELECT a.url, a.attempt,
    CASE WHEN v.url IS NULL THEN 'malformed'
         WHEN NOT json_exists(v.j, '$.next') OR NOT json_exists(v.j, '$.results') OR l.url IS NOT NULL THEN 'missing_key'
         WHEN n.url IS NOT NULL THEN 'null_films' END AS problem
  FROM page_attempts a
  LEFT JOIN valid_pages v ON v.url = a.url AND v.attempt = a.attempt
  LEFT JOIN lacking l ON l.url = a.url AND l.attempt = a.attempt
  LEFT JOIN null_sold n ON n.url = a.url AND n.attempt = a.attempt),
doc_attempts AS (SELECT DISTINCT url, attempt, body FROM film_docs WHERE status = 200),
valid_docs AS (
  SELECT url, attempt, CAST(body AS JSON) AS j FROM doc_attempts WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
doc_checks AS (
  SELECT a.url, a.attempt,
    CASE WHEN v.url IS NULL THEN 'malformed'
         WHEN NOT json_exists(v.j, '$.title') OR NOT json_exists(v.j, '$.release_date') THEN 'missing_key' END AS problem
  FROM doc_attempts a LEFT JOIN valid_docs v ON v.url = a.url AND v.attempt = a.attempt)
SELECT DISTINCT 'ship_pages' AS source_table, url, attempt, problem FROM page_checks WHERE problem IS NOT NULL
UNION ALL
SELECT DISTINCT 'film_docs', url, attempt, problem FROM doc_checks WHERE problem IS NOT NULL
"""

QUARANTINE_TREND_SQL = """
SELECT load_date, reason, count(*) AS n_sales
FROM (SELECT DISTINCT * FROM quarantined_sales)
GROUP BY load_date, reason
"""

RELATED_POSTERS_SQL = """
WITH bought AS (
  SELECT DISTINCT poster_content AS p, cust_id FROM film_sales_dw WHERE poster_content IS NOT NULL AND cust_id IS NOT NULL
), names AS (SELECT p, count(*) AS n FROM bought GROUP BY p),
scored AS (
  SELECT a.p, b.p AS q, (SELECT count(*) FROM bought x JOIN bought y USING (cust_id) WHERE x.p = a.p AND y.p = b.p) AS s, a.n + b.n AS total
  FROM names a JOIN names b ON a.p <> b.p
)
SELECT p AS poster_content,
       CAST(row_number() OVER (PARTITION BY p ORDER BY s / (total - s) DESC, s DESC, q) AS INTEGER) AS rank,
       q AS related_poster, s AS n_shared, s / (total - s) AS similarity
FROM scored WHERE s > 0
QUALIFY rank <= 10
"""

CUSTOMER_RECOMMENDATIONS_SQL = """
WITH bought AS (
  SELECT DISTINCT poster_content AS p, cust_id FROM film_sales_dw WHERE poster_content IS NOT NULL AND cust_id IS NOT NULL
), names AS (SELECT p, count(*) AS n FROM bought GROUP BY p),
shared AS (SELECT x.p, y.p AS q, count(*) AS s FROM bought x JOIN bought y USING (cust_id) WHERE x.p <> y.p GROUP BY x.p, y.p),
scored AS (
  SELECT s.p, s.q, s.s / (a.n + b.n - s.s) AS similarity, b.n AS buyers
  FROM shared s JOIN names a ON a.p = s.p JOIN names b ON b.p = s.q
), candidates AS (
  SELECT b.cust_id, s.q, s.similarity, s.buyers, b.p
  FROM bought b JOIN scored s ON s.p = b.p ANTI JOIN bought o ON o.cust_id = b.cust_id AND o.p = s.q
  QUALIFY row_number() OVER (PARTITION BY b.cust_id, s.q ORDER BY s.similarity DESC, b.p) = 1
)
SELECT cust_id, CAST(row_number() OVER (PARTITION BY cust_id ORDER BY similarity DESC, buyers DESC, q) AS INTEGER) AS rank,
       q AS poster_content, similarity AS score, p AS because_of
FROM candidates
QUALIFY rank <= 10
"""

WAREHOUSE_KEY_REPAIR_SQL = f"""
SELECT {WAREHOUSE_COLUMNS} FROM film_sales_dw
WHERE film_name IS NOT NULL AND poster_content IS NOT NULL AND cust_id IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY film_name, poster_content, cust_id
  ORDER BY source_timestamp DESC NULLS LAST, price DESC NULLS LAST, sales_rep DESC NULLS LAST,
           promo_code DESC NULLS LAST, "timestamp" DESC NULLS LAST, date_filmed DESC NULLS LAST) = 1
"""

CUSTOMER_ERASURE_SQL = """
SELECT 'film_sales_dw' AS source_table, film_name, date_filmed, poster_content, price, sales_rep, promo_code,
       "timestamp", cust_id, source_timestamp, NULL AS load_date, NULL AS reason
FROM film_sales_dw WHERE cust_id IS NULL OR cust_id IN (SELECT cust_id FROM poster_sales WHERE cust_id IS NOT NULL)
UNION ALL
SELECT 'quarantined_sales', NULL, NULL, poster_content, price, sales_rep, promo_code, NULL, cust_id, source_timestamp, load_date, reason
FROM quarantined_sales WHERE cust_id IS NULL OR cust_id IN (SELECT cust_id FROM poster_sales WHERE cust_id IS NOT NULL)
"""

WAREHOUSE_HISTORY_SQL = _STAGE + """,
versions AS (
  SELECT film_name, poster_content, cust_id, source_timestamp, price, sales_rep, promo_code FROM batch
  UNION ALL
  SELECT film_name, poster_content, cust_id, source_timestamp, price, sales_rep, promo_code FROM film_sales_dw
), chosen AS (
  SELECT * FROM versions
  WHERE film_name IS NOT NULL AND poster_content IS NOT NULL AND cust_id IS NOT NULL AND source_timestamp IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY film_name, poster_content, cust_id, source_timestamp
    ORDER BY price DESC NULLS LAST, sales_rep DESC NULLS LAST, promo_code DESC NULLS LAST) = 1
)
SELECT film_name, poster_content, cust_id, source_timestamp AS valid_from,
       lead(source_timestamp) OVER (PARTITION BY film_name, poster_content, cust_id ORDER BY source_timestamp) AS valid_to,
       price, sales_rep, promo_code
FROM chosen
"""

LOAD_RECONCILIATION_SQL = _MERGE + """,
latest AS (
  SELECT film_name AS f, poster_content AS p, cust_id AS c, max(source_timestamp) AS v FROM batch
  WHERE cust_id IS NOT NULL GROUP BY ALL
), held AS (
  SELECT film_name AS f, poster_content AS p, cust_id AS c, list(source_timestamp) AS vs FROM merged
  WHERE cust_id IS NOT NULL GROUP BY ALL
), both_sides AS (
  SELECT coalesce(l.f, h.f) AS f, coalesce(l.p, h.p) AS p, l.c AS source, h.c AS loaded, l.v, h.vs
  FROM latest l FULL JOIN held h ON l.f IS NOT DISTINCT FROM h.f AND l.p IS NOT DISTINCT FROM h.p AND l.c = h.c
), names AS (SELECT film_name AS f, poster_content AS p FROM batch UNION SELECT film_name, poster_content FROM merged)
SELECT n.f AS film_name, n.p AS poster_content, count(b.source) AS n_source,
       count(*) FILTER (WHERE b.source IS NOT NULL AND b.loaded IS NOT NULL) AS n_loaded,
       count(*) FILTER (WHERE b.source IS NOT NULL AND b.loaded IS NULL) AS n_missing,
       count(*) FILTER (WHERE b.source IS NOT NULL AND b.v IS NOT NULL AND NOT coalesce(list_contains(b.vs, b.v), true)) AS n_outdated,
       count(*) FILTER (WHERE b.source IS NULL AND b.loaded IS NOT NULL) AS n_surplus
FROM names n LEFT JOIN both_sides b ON b.f IS NOT DISTINCT FROM n.f AND b.p IS NOT DISTINCT FROM n.p
GROUP BY n.f, n.p
"""

# Each query with a fixed result, by name.
BY_QUERY = {
    "customer_erasure": CUSTOMER_ERASURE_SQL,
    "customer_recommendations": CUSTOMER_RECOMMENDATIONS_SQL,
    "load_reconciliation": LOAD_RECONCILIATION_SQL,
    "warehouse_history": WAREHOUSE_HISTORY_SQL,
    "warehouse_key_repair": WAREHOUSE_KEY_REPAIR_SQL,
    "quarantine_trend": QUARANTINE_TREND_SQL,
    "related_posters": RELATED_POSTERS_SQL,
    "film_summary": FILM_SUMMARY_SQL,
    "poster_film_summary": POSTER_FILM_SUMMARY_SQL,
    "release_year_summary": RELEASE_YEAR_SUMMARY_SQL,
    "release_date_price_correlation": RELEASE_DATE_PRICE_CORRELATION_SQL,
    "latest_responses": LATEST_RESPONSES_SQL,
    "check_responses": CHECK_RESPONSES_SQL,
    "paged_json_scan": PAGED_JSON_SCAN_SQL,
    "json_fields": JSON_FIELDS_SQL,
    "semi_join_sold": SEMI_JOIN_SOLD_SQL,
    "unnest_pairs": UNNEST_PAIRS_SQL,
    "distinct_urls": DISTINCT_URLS_SQL,
    "url_lookup": URL_LOOKUP_SQL,
    "outer_join_films": OUTER_JOIN_FILMS_SQL,
    "outer_join_sales": OUTER_JOIN_SALES_SQL,
    "stage_overwrite": STAGE_OVERWRITE_SQL,
    "relevant_sales": RELEVANT_SALES_SQL,
    "check_non_empty": CHECK_NON_EMPTY_SQL,
    "check_page_links": CHECK_PAGE_LINKS_SQL,
    "table_scan": TABLE_SCAN_SQL,
    "privacy_projection": PRIVACY_PROJECTION_SQL,
    "distinct_extract": DISTINCT_EXTRACT_SQL,
    "streaming_extract": STREAMING_EXTRACT_SQL,
    "distinct_keys": DISTINCT_KEYS_SQL,
    "row_count": ROW_COUNT_SQL,
    "not_in_composite": NOT_IN_COMPOSITE_SQL,
    "insert_new": INSERT_NEW_SQL,
    "distinct_film_dates": DISTINCT_FILM_DATES_SQL,
    "correct_film_date": CORRECT_FILM_DATE_SQL,
    "refresh_on_version": REFRESH_ON_VERSION_SQL,
    "warehouse_merge": WAREHOUSE_MERGE_SQL,
    "sales_by_film_load": SALES_BY_FILM_LOAD_SQL,
    "publish_snapshot": PUBLISH_SNAPSHOT_SQL,
    "streaming_merge": STREAMING_MERGE_SQL,
    "load_counts": LOAD_COUNTS_SQL,
    "load_change_log": LOAD_CHANGE_LOG_SQL,
    "changed_rows": CHANGED_ROWS_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "check_length": CHECK_LENGTH_SQL,
    "check_unique": CHECK_UNIQUE_SQL,
    "check_release_dates": CHECK_RELEASE_DATES_SQL,
    "parse_date_pattern": PARSE_DATE_PATTERN_SQL,
    "film_date_conflicts": FILM_DATE_CONFLICTS_SQL,
    "duplicate_target_keys": DUPLICATE_TARGET_KEYS_SQL,
    "version_conflicts": VERSION_CONFLICTS_SQL,
    "stale_film_dates": STALE_FILM_DATES_SQL,
    "orphan_target_rows": ORPHAN_TARGET_ROWS_SQL,
    "null_key_blockers": NULL_KEY_BLOCKERS_SQL,
    "unmatched_sales_quarantine": UNMATCHED_SALES_QUARANTINE_SQL,
    "unmatched_poster_summary": UNMATCHED_POSTER_SUMMARY_SQL,
    "customer_release_span": CUSTOMER_RELEASE_SPAN_SQL,
    "not_in_single": NOT_IN_SINGLE_SQL,
    "upsert_films": UPSERT_FILMS_SQL,
    "film_catalog_load": FILM_CATALOG_LOAD_SQL,
    "streaming_film_counts": STREAMING_FILM_COUNTS_SQL,
    "check_json_keys": CHECK_JSON_KEYS_SQL,
}
