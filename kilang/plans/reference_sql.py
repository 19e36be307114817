"""Reference SQL for DuckDB that states what each deterministic query returns.

The raw tables are expected as views under their own names. Text keys compare through
``lower(strip_accents(...))``, DuckDB's way of ignoring case and accents; orderings spell
out ``NULLS FIRST`` and the same tie-breakers as the Spark plans, so both sides pick the
same row. Queries whose answer is approximate, random or learned have no entry.
"""

from __future__ import annotations

# The clean views, as common table expressions shared by the queries below.
VIEWS_CTE = r"""
customers_clean AS (
    SELECT id,
           trim(name, ' ') AS customer_name,
           CASE
             WHEN regexp_matches(trim(dob, ' '), '^\d{4}-\d{1,2}-\d{1,2}$')
                  AND try_strptime(trim(dob, ' '), '%Y-%m-%d') IS NOT NULL
               THEN nullif(CAST(try_strptime(trim(dob, ' '), '%Y-%m-%d') AS DATE), DATE '1900-01-01')
             WHEN regexp_matches(trim(dob, ' '), '^\d{4}/\d{1,2}/\d{1,2}$')
               THEN CAST(try_strptime(trim(dob, ' '), '%Y/%m/%d') AS DATE)
             WHEN regexp_matches(trim(dob, ' '), '^\d{1,2}/\d{1,2}/\d{4}$')
               THEN CAST(try_strptime(trim(dob, ' '), '%d/%m/%Y') AS DATE)
           END AS dob,
           CASE WHEN starts_with(upper(trim(name, ' ')), 'PT ') THEN 'CORPORATE' ELSE 'INDIVIDUAL' END AS customer_type,
           created_at
    FROM customers_raw
),
sales_ranked AS (
    SELECT *, row_number() OVER (
               PARTITION BY lower(strip_accents(vin)), customer_id, lower(strip_accents(model)), invoice_date,
                            lower(strip_accents(price))
               ORDER BY created_at ASC NULLS FIRST, vin ASC NULLS FIRST, model ASC NULLS FIRST, price ASC NULLS FIRST
           ) AS rn
    FROM sales_raw
),
sales_first AS (
    SELECT * EXCLUDE (rn),
           CASE
             WHEN price IS NULL THEN NULL
             WHEN regexp_matches(replace(price, '.', ''), '^ *\+?[0-9]') THEN
               CASE WHEN TRY_CAST(regexp_extract(replace(price, '.', ''), '^ *\+?([0-9]+)', 1) AS HUGEINT)
                         <= 18446744073709551615
                    THEN CAST(regexp_extract(replace(price, '.', ''), '^ *\+?([0-9]+)', 1) AS DECIMAL(20, 0))
               END
             WHEN regexp_matches(replace(price, '.', ''), '^ *-[0-9]') THEN NULL
             ELSE CAST(0 AS DECIMAL(20, 0))
           END AS price_amount
    FROM sales_ranked WHERE rn = 1
),
sales_clean AS (SELECT vin, customer_id, model, invoice_date, price_amount, created_at FROM sales_first),
tickets_ranked AS (
    SELECT *, row_number() OVER (
               PARTITION BY lower(strip_accents(service_ticket))
               ORDER BY created_at ASC NULLS FIRST, service_ticket ASC NULLS FIRST, vin ASC NULLS FIRST,
                        customer_id ASC NULLS FIRST, model ASC NULLS FIRST, service_date ASC NULLS FIRST,
                        service_type ASC NULLS FIRST
           ) AS rn
    FROM after_sales_raw
),
after_sales_clean AS (
    SELECT service_ticket, vin, customer_id, model, service_date, upper(trim(service_type, ' ')) AS service_type,
           created_at
    FROM tickets_ranked WHERE rn = 1
),
curated AS (
    SELECT id, customer_id, address, city, province, created_at, ingested_at AS updated_at
    FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY id
                   ORDER BY created_at DESC NULLS LAST, ingested_at DESC NULLS LAST, source_file DESC NULLS LAST,
                            customer_id DESC NULLS LAST, address DESC NULLS LAST, city DESC NULLS LAST,
                            province DESC NULLS LAST
               ) AS rn
        FROM address_history
    ) WHERE rn = 1
),
customer_addresses_latest AS (
    SELECT customer_id, address, city, province, created_at
    FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY customer_id
                   ORDER BY created_at DESC NULLS LAST, updated_at DESC NULLS LAST, id DESC
               ) AS rn
        FROM curated
    ) WHERE rn = 1
)
"""


def _with(body: str) -> str:
    return f"WITH {VIEWS_CTE.strip()}\n{body.strip()}\n"


PRICE_CLASS_SQL = """
CASE WHEN price_amount >= 100000000 AND price_amount < 250000000 THEN 'LOW'
     WHEN price_amount >= 250000000 AND price_amount <= 400000000 THEN 'MEDIUM'
     WHEN price_amount > 400000000 THEN 'HIGH'
     ELSE 'UNCLASSIFIED' END
"""


def _sales_totals(fmt: str) -> str:
    return f"""
SELECT strftime(invoice_date, '{fmt}') AS periode, {PRICE_CLASS_SQL} AS class, min(model) AS model,
       CAST(sum(price_amount) AS DECIMAL(30, 0)) AS total
FROM sales_clean
GROUP BY 1, 2, lower(strip_accents(model))
ORDER BY periode NULLS FIRST, class NULLS FIRST, model NULLS FIRST
"""


SALES_REPORT = _with(_sales_totals("%Y-%m"))
SALES_REPORT_YEARLY = _with(_sales_totals("%Y"))

SERVICE_REPORT = _with(
    """
, counts AS (
    SELECT strftime(service_date, '%Y') AS periode, min(vin) AS vin, customer_id, count(*) AS count_service
    FROM after_sales_clean
    GROUP BY 1, lower(strip_accents(vin)), customer_id
)
SELECT c.periode, c.vin, cc.customer_name, coalesce(a.address, '-') AS address, c.count_service,
       CASE WHEN c.count_service > 10 THEN 'HIGH' WHEN c.count_service BETWEEN 5 AND 10 THEN 'MED' ELSE 'LOW' END
         AS priority
FROM counts c
LEFT JOIN customers_clean cc ON cc.id = c.customer_id
LEFT JOIN customer_addresses_latest a ON a.customer_id = c.customer_id
ORDER BY c.periode NULLS FIRST, c.count_service DESC, c.vin NULLS FIRST
"""
)

CUSTOMERS_CLEAN = _with("SELECT * FROM customers_clean")
SALES_CLEAN = _with("SELECT * FROM sales_clean")
AFTER_SALES_CLEAN = _with("SELECT * FROM after_sales_clean")
CUSTOMER_ADDRESSES_LATEST = _with("SELECT * FROM customer_addresses_latest")
ADDRESS_CURATED_REBUILD = _with("SELECT * FROM curated")

ADDRESS_SNAPSHOT_ASOF = """
SELECT id, customer_id, address, city, province, created_at, ingested_at AS updated_at
FROM (
    SELECT *, row_number() OVER (
               PARTITION BY id
               ORDER BY created_at DESC NULLS LAST, ingested_at DESC NULLS LAST, source_file DESC NULLS LAST,
                        customer_id DESC NULLS LAST, address DESC NULLS LAST, city DESC NULLS LAST,
                        province DESC NULLS LAST
           ) AS rn
    FROM address_history WHERE ingested_at <= TIMESTAMP '2024-01-01 00:00:00'
) WHERE rn = 1
"""

ADDRESS_VERSIONS = """
WITH ordered AS (
    SELECT *,
           row_number() OVER w AS pos,
           lag(customer_id) OVER w AS p_customer_id, lag(address) OVER w AS p_address,
           lag(city) OVER w AS p_city, lag(province) OVER w AS p_province
    FROM address_history
    WINDOW w AS (PARTITION BY id ORDER BY created_at NULLS FIRST, ingested_at NULLS FIRST, source_file NULLS FIRST,
                 customer_id NULLS FIRST, address NULLS FIRST, city NULLS FIRST, province NULLS FIRST)
), kept AS (
    SELECT * FROM ordered
    WHERE pos = 1 OR NOT (customer_id IS NOT DISTINCT FROM p_customer_id AND address IS NOT DISTINCT FROM p_address
                          AND city IS NOT DISTINCT FROM p_city AND province IS NOT DISTINCT FROM p_province)
)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version_no, customer_id, address, city, province,
       created_at AS valid_from, lead(created_at) OVER w AS valid_to
FROM kept
WINDOW w AS (PARTITION BY id ORDER BY created_at NULLS FIRST, ingested_at NULLS FIRST, source_file NULLS FIRST,
             customer_id NULLS FIRST, address NULLS FIRST, city NULLS FIRST, province NULLS FIRST)
"""

LATE_ADDRESS_ROWS = """
SELECT r.id, r.source_file, r.created_at, r.ingested_at, max(e.created_at) AS newest_before
FROM address_history r
JOIN address_history e ON e.id = r.id AND e.ingested_at < r.ingested_at
GROUP BY r.id, r.source_file, r.created_at, r.ingested_at, r.customer_id, r.address, r.city, r.province
HAVING max(e.created_at) > r.created_at
"""

ADDRESS_MOVES = _with(
    """
SELECT h.id, count(DISTINCT h.customer_id) AS owners, any_value(c.customer_id) AS current_customer_id
FROM address_history h JOIN curated c ON c.id = h.id
GROUP BY h.id HAVING count(DISTINCT h.customer_id) >= 2
"""
)

SERVICE_TYPE_MIX = _with(
    """
SELECT strftime(service_date, '%Y') AS periode, service_type, count(*) AS services,
       count(*) / sum(count(*)) OVER (PARTITION BY strftime(service_date, '%Y')) AS share
FROM after_sales_clean GROUP BY 1, 2
"""
)

TOP_SERVICED_VEHICLES = _with(
    """
, counted AS (
    SELECT strftime(service_date, '%Y') AS periode, min(vin) AS vin, count(*) AS count_service
    FROM after_sales_clean WHERE service_date IS NOT NULL AND vin IS NOT NULL
    GROUP BY 1, upper(vin)
)
SELECT * FROM (
    SELECT periode, vin, count_service,
           CAST(rank() OVER (PARTITION BY periode ORDER BY count_service DESC) AS INTEGER) AS rank
    FROM counted
) WHERE rank <= 10
"""
)

CUSTOMER_DOB_REJECTS = _with(
    """
SELECT r.id, r.dob AS dob_text,
       CASE WHEN regexp_matches(trim(r.dob, ' '), '^\\d{4}-\\d{1,2}-\\d{1,2}$')
                 AND CAST(try_strptime(trim(r.dob, ' '), '%Y-%m-%d') AS DATE) = DATE '1900-01-01'
            THEN 'placeholder' ELSE 'unparsed' END AS reason
FROM customers_raw r JOIN customers_clean c ON c.id = r.id
WHERE r.dob IS NOT NULL AND trim(r.dob, ' ') <> '' AND c.dob IS NULL
"""
)

ORPHAN_REFERENCES = _with(
    """
SELECT 'sales' AS source, customer_id, count(*) AS rows FROM sales_clean
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customers_raw) GROUP BY customer_id
UNION ALL
SELECT 'service', customer_id, count(*) FROM after_sales_clean
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM customers_raw) GROUP BY customer_id
"""
)

VEHICLE_SERVICE_HISTORY = _with(
    """
, s AS (SELECT vin, count(*) AS sales, min(invoice_date) AS first_invoice FROM sales_clean
        WHERE vin IS NOT NULL GROUP BY vin),
  a AS (SELECT vin, count(*) AS services, min(service_date) AS first_service, max(service_date) AS last_service
        FROM after_sales_clean WHERE vin IS NOT NULL GROUP BY vin)
SELECT coalesce(s.vin, a.vin) AS vin, coalesce(s.sales, 0) AS sales, s.first_invoice,
       coalesce(a.services, 0) AS services, a.first_service, a.last_service
FROM s FULL OUTER JOIN a ON s.vin = a.vin
"""
)

UNSOLD_SERVICED_VEHICLES = _with(
    """
SELECT vin, count(*) AS services, min(service_date) AS first_service, max(service_date) AS last_service
FROM after_sales_clean
WHERE vin IS NOT NULL AND vin NOT IN (SELECT vin FROM sales_raw WHERE vin IS NOT NULL)
GROUP BY vin
"""
)

VEHICLE_OWNERSHIP_CHANGES = _with(
    """
, pairs AS (
    SELECT vin, customer_id, true AS sold FROM sales_clean
    UNION ALL SELECT vin, customer_id, false FROM after_sales_clean
)
SELECT vin, count(DISTINCT customer_id) AS customers,
       count(DISTINCT CASE WHEN sold THEN customer_id END) AS sold_to
FROM pairs WHERE vin IS NOT NULL AND customer_id IS NOT NULL
GROUP BY vin HAVING count(DISTINCT customer_id) >= 2
"""
)

SERVICE_GAP_SESSIONS = _with(
    """
, flagged AS (
    SELECT vin, service_date,
           CASE WHEN lag(service_date) OVER (PARTITION BY vin ORDER BY service_date) IS NULL
                  OR service_date - lag(service_date) OVER (PARTITION BY vin ORDER BY service_date) >= 7
                THEN 1 ELSE 0 END AS s
    FROM after_sales_clean WHERE vin IS NOT NULL AND service_date IS NOT NULL
), numbered AS (
    SELECT vin, service_date,
           sum(s) OVER (PARTITION BY vin ORDER BY service_date ROWS UNBOUNDED PRECEDING) AS visit_no
    FROM flagged
)
SELECT vin, CAST(visit_no AS INTEGER) AS visit_no, min(service_date) AS visit_start, max(service_date) AS visit_end,
       count(*) AS services
FROM numbered GROUP BY vin, visit_no
"""
)

SALES_SERVICE_CONVERSION = _with(
    """
, sold AS (SELECT vin, invoice_date FROM sales_clean WHERE vin IS NOT NULL AND invoice_date IS NOT NULL)
SELECT strftime(invoice_date, '%Y-%m') AS periode, count(*) AS sold,
       count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM after_sales_clean a
           WHERE a.vin = sold.vin AND a.service_date BETWEEN sold.invoice_date AND sold.invoice_date + INTERVAL 365 DAY
       )) AS returned,
       count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM after_sales_clean a
           WHERE a.vin = sold.vin AND a.service_date BETWEEN sold.invoice_date AND sold.invoice_date + INTERVAL 365 DAY
       )) / count(*) AS rate
FROM sold GROUP BY 1
"""
)

FLEET_SERVICE_LOAD = _with(
    """
SELECT a.customer_id, strftime(a.service_date, '%Y-%m') AS periode, count(*) AS services,
       count(DISTINCT a.vin) AS vehicles
FROM after_sales_clean a JOIN customers_clean c ON c.id = a.customer_id AND c.customer_type = 'CORPORATE'
GROUP BY 1, 2
"""
)

SALES_BY_CUSTOMER_TYPE = _with(
    """
SELECT strftime(s.invoice_date, '%Y-%m') AS periode, c.customer_type, count(*) AS sales,
       CAST(sum(s.price_amount) AS DECIMAL(30, 0)) AS total
FROM sales_clean s LEFT JOIN customers_clean c ON c.id = s.customer_id
GROUP BY 1, 2
"""
)

CUSTOMERS_WITHOUT_ADDRESS = _with(
    """
SELECT a.customer_id, any_value(c.customer_name) AS customer_name, count(*) AS services
FROM after_sales_clean a LEFT JOIN customers_clean c ON c.id = a.customer_id
WHERE a.customer_id IS NOT NULL AND a.customer_id NOT IN (SELECT customer_id FROM customer_addresses_latest)
GROUP BY a.customer_id
"""
)

CUSTOMER_360 = _with(
    """
, b AS (SELECT customer_id, count(DISTINCT vin) AS vehicles_bought,
               CAST(sum(price_amount) AS DECIMAL(30, 0)) AS spend
        FROM sales_clean WHERE customer_id IS NOT NULL GROUP BY customer_id),
  s AS (SELECT customer_id, count(*) AS services, max(service_date) AS last_service
        FROM after_sales_clean WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT c.id, c.customer_name, c.customer_type, c.dob, l.city, coalesce(b.vehicles_bought, 0) AS vehicles_bought,
       b.spend, coalesce(s.services, 0) AS services, s.last_service
FROM customers_clean c
LEFT JOIN customer_addresses_latest l ON l.customer_id = c.id
LEFT JOIN b ON b.customer_id = c.id
LEFT JOIN s ON s.customer_id = c.id
"""
)

SALES_DUPLICATE_AUDIT = """
SELECT min(vin) AS vin, min(customer_id) AS customer_id, min(model) AS model, min(invoice_date) AS invoice_date,
       min(price) AS price, count(*) AS copies, min(created_at) AS first_created, max(created_at) AS last_created,
       count(*) FILTER (WHERE created_at IS NULL) AS null_created
FROM sales_raw
GROUP BY lower(strip_accents(vin)), customer_id, lower(strip_accents(model)), invoice_date, lower(strip_accents(price))
HAVING count(*) >= 2
"""

TICKET_CORRECTION_AUDIT = """
SELECT min(service_ticket) AS ticket, count(*) AS copies, count(DISTINCT service_ticket) AS spellings,
       count(DISTINCT service_date) AS dates, count(DISTINCT upper(trim(service_type, ' '))) AS types
FROM after_sales_raw
GROUP BY lower(strip_accents(service_ticket))
HAVING count(*) >= 2
"""

SALES_PRICE_REJECTS = _with(
    """
SELECT f.vin, f.customer_id, f.invoice_date, f.price, f.price_amount
FROM sales_first f
WHERE f.price IS NULL OR NOT regexp_matches(trim(f.price, ' '), '^([0-9]{1,3}([.][0-9]{3})*|[0-9]+)$')
"""
)

CUSTOMER_SEED_LOAD = """
SELECT id, name, dob, created_at FROM customers_raw
UNION ALL
SELECT id, name, dob, created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY intake_seq) AS rn FROM customer_intake
) WHERE rn = 1 AND id NOT IN (SELECT id FROM customers_raw)
"""

RAW_TABLE_PROFILE = """
SELECT 'sales_raw' AS table_name, column_name, rows, nulls, blanks, distinct_values FROM (
    SELECT 'vin' AS column_name, count(*) AS rows, count(*) - count(vin) AS nulls,
           count(*) FILTER (WHERE trim(vin, ' ') = '') AS blanks, count(DISTINCT vin) AS distinct_values FROM sales_raw
    UNION ALL SELECT 'customer_id', count(*), count(*) - count(customer_id), 0, count(DISTINCT customer_id) FROM sales_raw
    UNION ALL SELECT 'model', count(*), count(*) - count(model), count(*) FILTER (WHERE trim(model, ' ') = ''),
           count(DISTINCT model) FROM sales_raw
    UNION ALL SELECT 'invoice_date', count(*), count(*) - count(invoice_date), 0, count(DISTINCT invoice_date)
           FROM sales_raw
    UNION ALL SELECT 'price', count(*), count(*) - count(price), count(*) FILTER (WHERE trim(price, ' ') = ''),
           count(DISTINCT price) FROM sales_raw
    UNION ALL SELECT 'created_at', count(*), count(*) - count(created_at), 0, count(DISTINCT created_at) FROM sales_raw
)
UNION ALL
SELECT 'after_sales_raw', column_name, rows, nulls, blanks, distinct_values FROM (
    SELECT 'service_ticket' AS column_name, count(*) AS rows, count(*) - count(service_ticket) AS nulls,
           count(*) FILTER (WHERE trim(service_ticket, ' ') = '') AS blanks,
           count(DISTINCT service_ticket) AS distinct_values FROM after_sales_raw
    UNION ALL SELECT 'vin', count(*), count(*) - count(vin), count(*) FILTER (WHERE trim(vin, ' ') = ''),
           count(DISTINCT vin) FROM after_sales_raw
    UNION ALL SELECT 'customer_id', count(*), count(*) - count(customer_id), 0, count(DISTINCT customer_id)
           FROM after_sales_raw
    UNION ALL SELECT 'model', count(*), count(*) - count(model), count(*) FILTER (WHERE trim(model, ' ') = ''),
           count(DISTINCT model) FROM after_sales_raw
    UNION ALL SELECT 'service_date', count(*), count(*) - count(service_date), 0, count(DISTINCT service_date)
           FROM after_sales_raw
    UNION ALL SELECT 'service_type', count(*), count(*) - count(service_type),
           count(*) FILTER (WHERE trim(service_type, ' ') = ''), count(DISTINCT service_type) FROM after_sales_raw
    UNION ALL SELECT 'created_at', count(*), count(*) - count(created_at), 0, count(DISTINCT created_at)
           FROM after_sales_raw
)
"""

REDELIVERED_FILES = """
WITH files AS (
    SELECT d.drop_id, d.file_name,
           (SELECT string_agg(l.line_no || ':' || l.line, chr(10) ORDER BY l.line_no)
            FROM address_drop_lines l WHERE l.drop_id = d.drop_id) AS body,
           (SELECT count(*) FROM address_drop_lines l WHERE l.drop_id = d.drop_id) AS n
    FROM address_drops d
), links AS (
    SELECT d.drop_id, d.file_name,
           (SELECT max(e.drop_id) FROM files e WHERE e.drop_id < d.drop_id AND e.file_name = d.file_name) AS prev_name,
           (SELECT max(e.drop_id) FROM files e WHERE e.drop_id < d.drop_id AND e.n = d.n
                AND e.body IS NOT DISTINCT FROM d.body) AS prev_bytes
    FROM files d
)
SELECT drop_id, file_name, greatest(prev_name, prev_bytes) AS earlier_drop_id,
       coalesce(prev_name = greatest(prev_name, prev_bytes), false) AS same_name,
       coalesce(prev_bytes = greatest(prev_name, prev_bytes), false) AS same_bytes
FROM links WHERE coalesce(prev_name, prev_bytes) IS NOT NULL
"""

CUSTOMER_DUPLICATE_CLUSTERS = _with(
    """
, keyed AS (
    SELECT r.id, lower(strip_accents(trim(regexp_replace(r.name, '\\s+', ' ', 'g'), ' '))) AS k, c.dob
    FROM customers_raw r JOIN customers_clean c ON c.id = r.id
    WHERE r.name IS NOT NULL AND trim(regexp_replace(r.name, '\\s+', ' ', 'g'), ' ') <> '' AND c.dob IS NOT NULL
)
SELECT id, min(id) OVER (PARTITION BY k, dob) AS cluster_id, count(*) OVER (PARTITION BY k, dob) AS cluster_size
FROM keyed QUALIFY count(*) OVER (PARTITION BY k, dob) >= 2
"""
)

MODEL_NAME_VARIANTS = """
SELECT upper(strip_accents(model)) AS model_group, model AS spelling, count(*) AS rows
FROM (SELECT model FROM sales_raw UNION ALL SELECT model FROM after_sales_raw)
WHERE model IS NOT NULL GROUP BY model
"""

DAILY_SALES = _with(
    """
SELECT invoice_date, min(model) AS model, count(*) AS sales, CAST(sum(price_amount) AS DECIMAL(30, 0)) AS total
FROM sales_clean
GROUP BY invoice_date, lower(strip_accents(model))
"""
)

SERVICE_COUNTS = _with(
    """
SELECT strftime(service_date, '%Y') AS periode, min(vin) AS vin, customer_id, count(*) AS count_service,
       CASE WHEN count(*) > 10 THEN 'HIGH' WHEN count(*) BETWEEN 5 AND 10 THEN 'MED' ELSE 'LOW' END AS priority
FROM after_sales_clean
GROUP BY 1, lower(strip_accents(vin)), customer_id
"""
)

HOURLY_INTAKE = """
SELECT date_trunc('hour', created_at) AS window_start, date_trunc('hour', created_at) + INTERVAL 1 HOUR AS window_end,
       count(*) AS rows
FROM after_sales_raw WHERE created_at IS NOT NULL
GROUP BY 1
"""

VEHICLE_OWNER_GROUPS = f"""
WITH RECURSIVE {VIEWS_CTE.strip()},
pairs AS (
    SELECT DISTINCT customer_id AS c, vin FROM (
        SELECT vin, customer_id FROM sales_clean UNION ALL SELECT vin, customer_id FROM after_sales_clean
    ) WHERE vin IS NOT NULL AND customer_id IS NOT NULL
),
links AS (SELECT DISTINCT a.c AS x, b.c AS y FROM pairs a JOIN pairs b ON a.vin = b.vin),
reach(x, y) AS (SELECT x, y FROM links UNION SELECT r.x, l.y FROM reach r JOIN links l ON l.x = r.y)
SELECT x AS customer_id, min(y) AS group_id, count(DISTINCT y) AS group_size FROM reach GROUP BY x
"""

DATAMART_REFRESH = _with(
    f"""
, report_groups AS (
    SELECT 1 FROM sales_clean
    GROUP BY strftime(invoice_date, '%Y-%m'), {PRICE_CLASS_SQL}, lower(strip_accents(model))
), service_groups AS (
    SELECT 1 FROM after_sales_clean
    GROUP BY strftime(service_date, '%Y'), lower(strip_accents(vin)), customer_id
)
SELECT 'customers_clean' AS table_name, count(*) AS row_count FROM customers_clean
UNION ALL SELECT 'sales_clean', count(*) FROM sales_clean
UNION ALL SELECT 'after_sales_clean', count(*) FROM after_sales_clean
UNION ALL SELECT 'customer_addresses_latest', count(*) FROM customer_addresses_latest
UNION ALL SELECT 'sales_report', count(*) FROM report_groups
UNION ALL SELECT 'service_report', count(*) FROM service_groups
"""
)

SALES_AREA_REPORT = _with(
    """
, daily AS (SELECT DISTINCT customer_id, invoice_date FROM sales_clean WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL),
ids AS (
    SELECT DISTINCT d.customer_id AS buyer, d.invoice_date, h.id
    FROM daily d JOIN address_history h ON h.customer_id = d.customer_id AND CAST(h.created_at AS DATE) <= d.invoice_date
),
versions AS (
    SELECT i.buyer, i.invoice_date, h.*, row_number() OVER (
        PARTITION BY i.buyer, i.invoice_date, h.id ORDER BY h.created_at DESC, h.ingested_at DESC, h.source_file DESC
    ) AS newest
    FROM ids i JOIN address_history h ON h.id = i.id AND CAST(h.created_at AS DATE) <= i.invoice_date
),
lived AS (
    SELECT buyer, invoice_date, province, city, row_number() OVER (
        PARTITION BY buyer, invoice_date ORDER BY created_at DESC, ingested_at DESC, id DESC
    ) AS best
    FROM versions WHERE newest = 1 AND customer_id = buyer
)
SELECT strftime(s.invoice_date, '%Y') AS periode, l.province, l.city, count(*) AS sales,
       CAST(sum(s.price_amount) AS DECIMAL(30,0)) AS total
FROM sales_clean s LEFT JOIN lived l ON l.buyer = s.customer_id AND l.invoice_date = s.invoice_date AND l.best = 1
GROUP BY ALL
"""
)

SALES_MONTH_CLOSE_CHANGES = _with(
    f"""
, classed AS (
    SELECT strftime(invoice_date, '%Y-%m') AS periode, {PRICE_CLASS_SQL} AS class, upper(strip_accents(model)) AS model, price_amount,
           coalesce(created_at >= date_trunc('month', invoice_date) + INTERVAL 1 MONTH, false) AS late
    FROM sales_clean
)
SELECT periode, class, model, count(*) FILTER (late) AS late_sales,
       CAST(sum(price_amount) FILTER (NOT late) AS DECIMAL(30,0)) AS closing_total,
       CAST(sum(price_amount) AS DECIMAL(30,0)) AS current_total
FROM classed GROUP BY ALL HAVING count(*) FILTER (late) > 0
"""
)

CUSTOMER_MASTER_MERGE = _with(
    """
, keyed AS (
    SELECT r.id, lower(strip_accents(trim(regexp_replace(r.name, '\\s+', ' ', 'g'), ' '))) AS k, c.dob
    FROM customers_raw r JOIN customers_clean c ON c.id = r.id
    WHERE r.name IS NOT NULL AND trim(regexp_replace(r.name, '\\s+', ' ', 'g'), ' ') <> '' AND c.dob IS NOT NULL
),
kept AS (
    SELECT r.id, r.name, coalesce(k.first, r.id) AS kept_id
    FROM customers_raw r LEFT JOIN (SELECT id, min(id) OVER (PARTITION BY k, dob) AS first FROM keyed) k ON k.id = r.id
),
sold AS (SELECT k.kept_id, count(*) AS n FROM sales_raw t JOIN kept k ON k.id = t.customer_id GROUP BY 1),
serviced AS (SELECT k.kept_id, count(*) AS n FROM after_sales_raw t JOIN kept k ON k.id = t.customer_id GROUP BY 1),
housed AS (SELECT k.kept_id, count(*) AS n FROM address_history t JOIN kept k ON k.id = t.customer_id GROUP BY 1),
registered AS (SELECT kept_id, count(*) AS n FROM kept GROUP BY 1)
SELECT k.id, k.name, r.n AS registrations, coalesce(s.n, 0) AS sales, coalesce(v.n, 0) AS services,
       coalesce(h.n, 0) AS addresses
FROM kept k JOIN registered r ON r.kept_id = k.id LEFT JOIN sold s ON s.kept_id = k.id
LEFT JOIN serviced v ON v.kept_id = k.id LEFT JOIN housed h ON h.kept_id = k.id
WHERE k.id = k.kept_id
"""
)

REFERENCE_SQL = {
    "customers_clean": CUSTOMERS_CLEAN,
    "sales_clean": SALES_CLEAN,
    "after_sales_clean": AFTER_SALES_CLEAN,
    "customer_addresses_latest": CUSTOMER_ADDRESSES_LATEST,
    "sales_report": SALES_REPORT,
    "sales_report_yearly": SALES_REPORT_YEARLY,
    "sales_area_report": SALES_AREA_REPORT,
    "customer_master_merge": CUSTOMER_MASTER_MERGE,
    "sales_month_close_changes": SALES_MONTH_CLOSE_CHANGES,
    "service_report": SERVICE_REPORT,
    "address_curated_rebuild": ADDRESS_CURATED_REBUILD,
    "address_snapshot_asof": ADDRESS_SNAPSHOT_ASOF,
    "address_upsert": ADDRESS_CURATED_REBUILD,
    "address_versions": ADDRESS_VERSIONS,
    "late_address_rows": LATE_ADDRESS_ROWS,
    "address_moves": ADDRESS_MOVES,
    "service_type_mix": SERVICE_TYPE_MIX,
    "top_serviced_vehicles": TOP_SERVICED_VEHICLES,
    "customer_dob_rejects": CUSTOMER_DOB_REJECTS,
    "orphan_references": ORPHAN_REFERENCES,
    "vehicle_service_history": VEHICLE_SERVICE_HISTORY,
    "unsold_serviced_vehicles": UNSOLD_SERVICED_VEHICLES,
    "vehicle_ownership_changes": VEHICLE_OWNERSHIP_CHANGES,
    "service_gap_sessions": SERVICE_GAP_SESSIONS,
    "sales_service_conversion": SALES_SERVICE_CONVERSION,
    "fleet_service_load": FLEET_SERVICE_LOAD,
    "sales_by_customer_type": SALES_BY_CUSTOMER_TYPE,
    "customers_without_address": CUSTOMERS_WITHOUT_ADDRESS,
    "customer_360": CUSTOMER_360,
    "sales_duplicate_audit": SALES_DUPLICATE_AUDIT,
    "ticket_correction_audit": TICKET_CORRECTION_AUDIT,
    "sales_price_rejects": SALES_PRICE_REJECTS,
    "customer_seed_load": CUSTOMER_SEED_LOAD,
    "customer_intake_stream": CUSTOMER_SEED_LOAD,
    "raw_table_profile": RAW_TABLE_PROFILE,
    "redelivered_files": REDELIVERED_FILES,
    "customer_duplicate_clusters": CUSTOMER_DUPLICATE_CLUSTERS,
    "model_name_variants": MODEL_NAME_VARIANTS,
    "sales_dedupe_stream": SALES_CLEAN,
    "ticket_dedupe_stream": AFTER_SALES_CLEAN,
    "sales_report_stream": SALES_REPORT,
    "report_database_export": SALES_REPORT,
    "daily_sales_stream": DAILY_SALES,
    "service_counts_stream": SERVICE_COUNTS,
    "service_intake_hourly_stream": HOURLY_INTAKE,
    "vehicle_owner_groups": VEHICLE_OWNER_GROUPS,
    "datamart_refresh": DATAMART_REFRESH,
}
