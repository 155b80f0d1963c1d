"""Reference SQL (DuckDB dialect) for the queries in `linetally.warehouse`.

Each constant states, independently of the Spark code, what one warehouse
query returns with its default parameters (year 2022, address 10.0.0.1),
over views named after the tables (`sales_text`, `access_text`,
`sale_records`, `job_runs`). The tests run both and compare the rows.
Statements for jobs that must fail on unreadable input call DuckDB's
error(), so they fail on the same inputs.
"""

# Lines of visible files (names not starting with '.' or '_') of a line table.
_VISIBLE = r"NOT regexp_matches(path, '(^|/)[._][^/]*$')"

# Sales lines with their fields read leniently: tokens split at single spaces (empty ones kept),
# a dd-MM-yyyy date whose day past the month's end means the last day, and a Java double price.
SALES_FIELDS_SQL = rf"""
WITH sales_lines AS (
  SELECT path, line_no, line, string_split(line, ' ') AS t
  FROM sales_text WHERE {_VISIBLE}
), sales_fields AS (
  SELECT path, line_no, line,
         len(t) >= 4 AS has_fields,
         CASE WHEN regexp_matches(t[1], '^(0[1-9]|[12][0-9]|3[01])-(0[1-9]|1[0-2])-[0-9]{{4}}$')
                   AND substr(t[1], 7, 4) <> '0000'
              THEN least(
                     make_date(CAST(substr(t[1], 7, 4) AS INTEGER), CAST(substr(t[1], 4, 2) AS INTEGER), 1)
                       + (CAST(substr(t[1], 1, 2) AS INTEGER) - 1),
                     last_day(make_date(CAST(substr(t[1], 7, 4) AS INTEGER), CAST(substr(t[1], 4, 2) AS INTEGER), 1)))
         END AS sale_date,
         t[2] AS city,
         t[3] AS product,
         CASE WHEN regexp_matches(t[4],
                '^[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)[\x00-\x20]*$')
              THEN CAST(regexp_replace(regexp_replace(t[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[dDfF]$', '')
                        AS DOUBLE)
         END AS price
  FROM sales_lines
)
"""

# Access-log lines with the address before the first ' -- ' (the whole line without one) and
# the status: token 5 of the request part, an integer of optional sign and ASCII digits.
ACCESS_FIELDS_SQL = rf"""
WITH access_lines AS (
  SELECT path, line_no, line FROM access_text WHERE {_VISIBLE}
), access_tokens AS (
  SELECT path, line_no, line,
         position(' -- ' IN line) > 0 AS has_sep,
         split_part(line, ' -- ', 1) AS addr,
         CASE WHEN position(' -- ' IN line) > 0
              THEN string_split(split_part(line, ' -- ', 2), ' ')[6] END AS tok
  FROM access_lines
), access_fields AS (
  SELECT path, line_no, line, has_sep, addr,
         CASE WHEN regexp_matches(tok, '^[+-]?[0-9]+$') THEN TRY_CAST(tok AS INTEGER) END AS status
  FROM access_tokens
)
"""

# ---------------------------------------------------------------- sales over raw lines

READ_SALES_LINES_SQL = f"SELECT path, line_no, line FROM sales_text WHERE {_VISIBLE}"

LOAD_SALES_TABLE_SQL = SALES_FIELDS_SQL + """
, reasons AS (
  SELECT *, CASE WHEN NOT has_fields THEN 'too_few_tokens'
                 WHEN sale_date IS NULL THEN 'bad_date'
                 WHEN price IS NULL THEN 'bad_price' END AS reason
  FROM sales_fields
)
SELECT path, line_no,
       CASE WHEN reason IS NULL THEN sale_date END AS sale_date,
       CASE WHEN reason IS NULL THEN city END AS city,
       CASE WHEN reason IS NULL THEN product END AS product,
       CASE WHEN reason IS NULL THEN price END AS price,
       reason
FROM reasons
"""

SALES_BY_CITY_SQL = SALES_FIELDS_SQL + """
SELECT city,
       sum(CASE WHEN has_fields AND price IS NOT NULL THEN price ELSE error('unreadable sales line') END)
         AS total_sales
FROM sales_fields GROUP BY city ORDER BY city
"""

SALES_BY_CITY_FOR_YEAR_SQL = SALES_FIELDS_SQL + """
SELECT city,
       sum(CASE WHEN has_fields AND price IS NOT NULL THEN price ELSE error('unreadable sales line') END)
         AS total_sales
FROM sales_fields
WHERE year(CASE WHEN sale_date IS NULL THEN error('unreadable sale date') ELSE sale_date END) = 2022
GROUP BY city ORDER BY city
"""

SALES_BY_CITY_VALIDATED_SQL = SALES_FIELDS_SQL + """
SELECT city, sum(price) AS total_sales
FROM sales_fields WHERE has_fields AND price IS NOT NULL
GROUP BY city ORDER BY city
"""

SALES_BY_CITY_FOR_YEAR_VALIDATED_SQL = SALES_FIELDS_SQL + """
SELECT city, sum(price) AS total_sales
FROM sales_fields WHERE has_fields AND price IS NOT NULL AND year(sale_date) = 2022
GROUP BY city ORDER BY city
"""

SALES_BY_CITY_AND_YEAR_SQL = SALES_FIELDS_SQL + """
SELECT city, CAST(year(sale_date) AS INTEGER) AS sale_year, sum(price) AS total_sales
FROM sales_fields WHERE has_fields AND price IS NOT NULL AND sale_date IS NOT NULL
GROUP BY city, sale_year ORDER BY city, sale_year
"""

SALES_OF_YEAR_SQL = SALES_FIELDS_SQL + """
SELECT path, line_no, sale_date, city, product, price
FROM sales_fields WHERE has_fields AND price IS NOT NULL AND year(sale_date) = 2022
"""

# ---------------------------------------------------------------- sales over the typed export

SALES_BY_CITY_RECORDS_SQL = """
SELECT city, sum(price) AS total_sales
FROM sale_records WHERE city IS NOT NULL AND price IS NOT NULL
GROUP BY city ORDER BY city
"""

SALES_BY_CITY_FOR_YEAR_RECORDS_SQL = """
SELECT city, sum(price) AS total_sales
FROM sale_records WHERE city IS NOT NULL AND price IS NOT NULL AND year(sale_date) = 2022
GROUP BY city ORDER BY city
"""

SALES_BY_CITY_AND_YEAR_RECORDS_SQL = """
SELECT city, CAST(year(sale_date) AS INTEGER) AS sale_year, sum(price) AS total_sales
FROM sale_records WHERE city IS NOT NULL AND price IS NOT NULL AND sale_date IS NOT NULL
GROUP BY city, sale_year ORDER BY city, sale_year
"""

# ---------------------------------------------------------------- access logs

LOAD_ACCESS_LOG_TABLE_SQL = ACCESS_FIELDS_SQL + """
SELECT path, line_no,
       CASE WHEN has_sep THEN addr END AS ip,
       CASE WHEN has_sep THEN status END AS status
FROM access_fields
"""

REQUEST_REPORT_SQL = ACCESS_FIELDS_SQL + """
SELECT metric, requests FROM (
  SELECT 'total-request' AS metric, count(*) AS requests FROM access_fields
  UNION ALL
  SELECT '10.0.0.1' AS metric,
         count(*) FILTER (WHERE (CASE WHEN status IS NULL THEN error('unreadable status') ELSE status END) = 200)
  FROM access_fields WHERE addr = '10.0.0.1'
) WHERE requests > 0 ORDER BY metric
"""

REQUEST_REPORT_VALIDATED_SQL = ACCESS_FIELDS_SQL + """
SELECT metric, requests FROM (
  SELECT 'total-request' AS metric, count(*) AS requests FROM access_fields
  UNION ALL
  SELECT '10.0.0.1' AS metric, count(*) FILTER (WHERE status = 200)
  FROM access_fields WHERE addr = '10.0.0.1'
) WHERE requests > 0 ORDER BY metric
"""

REQUESTS_BY_IP_SQL = ACCESS_FIELDS_SQL + """
SELECT addr AS ip, count(*) AS requests, count(*) FILTER (WHERE status = 200) AS successes
FROM access_fields WHERE has_sep GROUP BY addr ORDER BY ip
"""

SUCCESSES_BY_IP_SQL = ACCESS_FIELDS_SQL + """
SELECT addr AS ip, count(*) AS successes
FROM access_fields WHERE has_sep AND status = 200 GROUP BY addr ORDER BY ip
"""

REQUESTS_FROM_IP_SQL = ACCESS_FIELDS_SQL + """
SELECT path, line_no, line, status FROM access_fields WHERE has_sep AND addr = '10.0.0.1'
"""

# ---------------------------------------------------------------- recorded runs (brute force: every run joined to its lines)

_RUN_FIRST_OUTPUT = (
    "EXISTS (SELECT 1 FROM job_runs o WHERE o.output_path = r.output_path"
    " AND (o.submitted_at < r.submitted_at OR (o.submitted_at = r.submitted_at AND o.run_id < r.run_id)))"
)

SALES_RUNS_REPORT_SQL = SALES_FIELDS_SQL + rf"""
, runs AS (
  SELECT r.run_id, r.job, r.input_path, {_RUN_FIRST_OUTPUT} AS output_taken,
         CASE WHEN r.job = 'sales-by-city-year'
              THEN TRY_CAST(regexp_extract(r.arg, '^[\x00-\x20]*([+-]?[0-9]+)[\x00-\x20]*$', 1) AS INTEGER)
         END AS run_year
  FROM job_runs r WHERE r.job IN ('sales-by-city', 'sales-by-city-year')
), run_lines AS (
  SELECT r.run_id, r.job, r.run_year, f.*
  FROM runs r JOIN sales_fields f ON f.path = r.input_path OR starts_with(f.path, r.input_path || '/')
), failed AS (
  SELECT run_id FROM runs WHERE output_taken OR (job = 'sales-by-city-year' AND run_year IS NULL)
  UNION
  SELECT run_id FROM run_lines WHERE job = 'sales-by-city' AND NOT (has_fields AND price IS NOT NULL)
  UNION
  SELECT run_id FROM run_lines
  WHERE job = 'sales-by-city-year'
    AND (sale_date IS NULL OR (year(sale_date) = run_year AND NOT (has_fields AND price IS NOT NULL)))
)
SELECT run_id, city, sum(price) AS total_sales
FROM run_lines
WHERE run_id NOT IN (SELECT run_id FROM failed)
  AND (job = 'sales-by-city' OR year(sale_date) = run_year)
GROUP BY run_id, city ORDER BY run_id, city
"""

LOGS_RUNS_REPORT_SQL = ACCESS_FIELDS_SQL + f"""
, runs AS (
  SELECT r.run_id, r.input_path, r.arg, {_RUN_FIRST_OUTPUT} AS output_taken
  FROM job_runs r WHERE r.job = 'logs-analyser'
), run_lines AS (
  SELECT r.run_id, r.arg, f.*
  FROM runs r JOIN access_fields f ON f.path = r.input_path OR starts_with(f.path, r.input_path || '/')
), failed AS (
  SELECT run_id FROM runs WHERE arg IS NULL OR arg = 'total-request' OR output_taken
  UNION
  SELECT run_id FROM run_lines WHERE addr = arg AND status IS NULL
), report AS (
  SELECT run_id, 'total-request' AS metric, count(*) AS requests FROM run_lines GROUP BY run_id
  UNION ALL
  SELECT run_id, arg AS metric, count(*) AS requests FROM run_lines
  WHERE addr = arg AND status = 200 GROUP BY run_id, arg
)
SELECT run_id, metric, requests FROM report
WHERE requests > 0 AND run_id NOT IN (SELECT run_id FROM failed)
ORDER BY run_id, metric
"""

# ---------------------------------------------------------------- single operators

CITY_PRICES_OF_TYPED_SALES_SQL = SALES_FIELDS_SQL + """
SELECT city, price FROM sales_fields WHERE has_fields AND sale_date IS NOT NULL AND price IS NOT NULL
"""

SUM_BY_CITY_OF_TYPED_SALES_SQL = SALES_FIELDS_SQL + """
SELECT city, sum(price) AS total_sales
FROM sales_fields WHERE has_fields AND sale_date IS NOT NULL AND price IS NOT NULL
GROUP BY city
"""

SALE_RECORDS_OF_YEAR_SQL = """
SELECT receipt_id, sale_date, city, product, price, exported_at FROM sale_records WHERE year(sale_date) = 2022
"""

TYPED_REQUESTS_FROM_SQL = ACCESS_FIELDS_SQL + """
SELECT addr AS ip, status FROM access_fields WHERE has_sep AND addr = '10.0.0.1'
"""

TYPED_SUCCESSFUL_REQUESTS_SQL = ACCESS_FIELDS_SQL + """
SELECT addr AS ip, status FROM access_fields WHERE has_sep AND status = 200
"""

TOTAL_ACCESS_LINES_SQL = f"""
SELECT 'total-request' AS metric, count(*) AS requests
FROM access_text WHERE {_VISIBLE} HAVING count(*) > 0
"""

REQUESTS_PER_ADDRESS_SQL = ACCESS_FIELDS_SQL + """
SELECT addr AS ip, count(*) AS requests FROM access_fields WHERE has_sep GROUP BY addr
"""

NUMBERED_CITY_REPORT_SQL = SALES_FIELDS_SQL + """
SELECT row_number() OVER (ORDER BY city) AS line_no, city, total_sales FROM (
  SELECT city, sum(price) AS total_sales
  FROM sales_fields WHERE has_fields AND price IS NOT NULL GROUP BY city
)
"""

STACKED_REQUEST_REPORT_SQL = REQUEST_REPORT_VALIDATED_SQL

# ---------------------------------------------------------------- run outcomes and quarantined lines

SALES_RUN_OUTCOMES_SQL = SALES_FIELDS_SQL + rf"""
, runs AS (
  SELECT r.run_id, r.job, r.input_path, r.output_path, r.arg, {_RUN_FIRST_OUTPUT} AS output_taken,
         CASE WHEN r.job = 'sales-by-city-year'
              THEN TRY_CAST(regexp_extract(r.arg, '^[\x00-\x20]*([+-]?[0-9]+)[\x00-\x20]*$', 1) AS INTEGER)
         END AS run_year
  FROM job_runs r WHERE r.job IN ('sales-by-city', 'sales-by-city-year')
), run_lines AS (
  SELECT r.run_id, r.run_year, f.*
  FROM runs r JOIN sales_fields f ON f.path = r.input_path OR starts_with(f.path, r.input_path || '/')
), checked AS (
  SELECT r.*, CASE
      WHEN output_taken THEN 'output_exists'
      WHEN job = 'sales-by-city-year' AND run_year IS NULL THEN 'bad_year'
      WHEN job = 'sales-by-city' AND EXISTS (
        SELECT 1 FROM run_lines l WHERE l.run_id = r.run_id AND NOT (l.has_fields AND l.price IS NOT NULL))
        THEN 'unreadable_line'
      WHEN job = 'sales-by-city-year' AND EXISTS (
        SELECT 1 FROM run_lines l WHERE l.run_id = r.run_id AND l.sale_date IS NULL)
        THEN 'unreadable_date'
      WHEN job = 'sales-by-city-year' AND EXISTS (
        SELECT 1 FROM run_lines l WHERE l.run_id = r.run_id AND year(l.sale_date) = l.run_year
          AND NOT (l.has_fields AND l.price IS NOT NULL))
        THEN 'unreadable_line'
    END AS reason
  FROM runs r
)
SELECT run_id, job, input_path, output_path, arg, reason IS NULL AS succeeded, reason FROM checked
"""

LOG_RUN_OUTCOMES_SQL = ACCESS_FIELDS_SQL + f"""
, runs AS (
  SELECT r.run_id, r.job, r.input_path, r.output_path, r.arg, {_RUN_FIRST_OUTPUT} AS output_taken
  FROM job_runs r WHERE r.job = 'logs-analyser'
), checked AS (
  SELECT r.*, CASE
      WHEN arg IS NULL THEN 'no_address'
      WHEN arg = 'total-request' THEN 'reserved_address'
      WHEN output_taken THEN 'output_exists'
      WHEN EXISTS (
        SELECT 1 FROM access_fields f
        WHERE (f.path = r.input_path OR starts_with(f.path, r.input_path || '/'))
          AND f.addr = r.arg AND f.status IS NULL)
        THEN 'unreadable_status'
    END AS reason
  FROM runs r
)
SELECT run_id, job, input_path, output_path, arg, reason IS NULL AS succeeded, reason FROM checked
"""

SALES_LINE_QUARANTINE_SQL = SALES_FIELDS_SQL + """
SELECT path, line_no, line, reason FROM (
  SELECT *, CASE WHEN NOT has_fields THEN 'too_few_tokens'
                 WHEN sale_date IS NULL THEN 'bad_date'
                 WHEN price IS NULL THEN 'bad_price' END AS reason
  FROM sales_fields
) WHERE reason IS NOT NULL
"""

SALES_BY_CITY_QUARANTINE_SQL = SALES_FIELDS_SQL + """
SELECT path, line_no, line, CASE WHEN NOT has_fields THEN 'too_few_tokens' ELSE 'bad_price' END AS reason
FROM sales_fields WHERE NOT has_fields OR price IS NULL
"""

SALES_BY_CITY_FOR_YEAR_QUARANTINE_SQL = SALES_FIELDS_SQL + """
SELECT path, line_no, line, reason FROM (
  SELECT *, CASE WHEN NOT has_fields THEN 'too_few_tokens'
                 WHEN sale_date IS NULL THEN 'bad_date'
                 WHEN price IS NULL THEN 'bad_price' END AS reason
  FROM sales_fields WHERE sale_date IS NULL OR year(sale_date) = 2022
) WHERE reason IS NOT NULL
"""

ACCESS_LOG_QUARANTINE_SQL = ACCESS_FIELDS_SQL + """
SELECT path, line_no, line, CASE WHEN NOT has_sep THEN 'no_address' ELSE 'bad_status' END AS reason
FROM access_fields WHERE NOT has_sep OR status IS NULL
"""

REQUEST_QUARANTINE_SQL = ACCESS_FIELDS_SQL + """
SELECT path, line_no, line, 'bad_status' AS reason FROM access_fields WHERE addr = '10.0.0.1' AND status IS NULL
"""

# ---------------------------------------------------------------- delivered files, prices and subtotals

LOAD_SALES_FILES_SQL = rf"""
WITH last_files AS (
  SELECT path, regexp_replace(ltrim(content, chr(65279)), '\r\n?', chr(10), 'g') AS text
  FROM sales_files WHERE {_VISIBLE}
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY delivered_at DESC, delivery_id DESC) = 1
), split_files AS (
  SELECT path, string_split(CASE WHEN suffix(text, chr(10)) THEN left(text, -1) ELSE text END, chr(10)) AS l
  FROM last_files WHERE text <> ''
)
SELECT path, unnest(range(1, len(l) + 1)) AS line_no, unnest(l) AS line FROM split_files
"""

PRICE_QUANTILES_BY_CITY_SQL = SALES_FIELDS_SQL + """
, ranked AS (
  SELECT city, price, row_number() OVER (PARTITION BY city ORDER BY price) AS place,
         count(*) OVER (PARTITION BY city) AS sales
  FROM sales_fields WHERE has_fields AND isfinite(price)
)
SELECT city, any_value(sales) AS sales,
       min(price) FILTER (place * 100 >= 5 * sales) AS p5, min(price) FILTER (place * 100 >= 25 * sales) AS p25,
       min(price) FILTER (place * 100 >= 50 * sales) AS p50, min(price) FILTER (place * 100 >= 75 * sales) AS p75,
       min(price) FILTER (place * 100 >= 95 * sales) AS p95
FROM ranked GROUP BY city
"""

SALES_CUBE_SQL = """
WITH priced AS (
  SELECT city, product, CAST(date_trunc('month', sale_date) AS DATE) AS month, price FROM sale_records WHERE price IS NOT NULL
)
SELECT grouping(city) = 0 AS by_city, grouping(product) = 0 AS by_product, grouping(month) = 0 AS by_month,
       city, product, month, count(*) AS sales, sum(price) AS total_sales
FROM priced GROUP BY CUBE (city, product, month)
"""
