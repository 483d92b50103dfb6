"""Reference SQL (DuckDB dialect) for the jobs in ``table_queries``.

Each constant states, over the tables registered as views under their own names
(``txn_lines``, ``landed_files``, ``pos_sales``), what the matching job returns.
The SQL re-derives the line rules independently of the Spark expressions:
Java's double grammar is written out as regular expressions, and hex floats are
evaluated from their digits.  Tests run both and compare.

DuckDB's ``round`` and ``printf`` round half-cents differently from Java's
``%.2f``; the test data prices are whole cents, so sums never end in half a cent.
"""

# Every landed line classified: skipped, valid, too_few_fields or bad_number,
# with the typed fields of valid lines.  The other constants build on it.
CLASSIFIED_LINES_SQL = r"""
WITH raw AS (
    SELECT file_name, line_no,
           CASE WHEN line_no = 1 AND starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END AS v
    FROM txn_lines
), trimmed AS (
    SELECT file_name, line_no, regexp_replace(v, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS line
    FROM raw
), fields AS (
    SELECT file_name, line_no, line, string_split(rtrim(line, ','), ',') AS f
    FROM trimmed
), texts AS (
    SELECT file_name, line_no, line, len(f) AS n, f[3] AS category_text,
           regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS pt,
           f[5] AS qt
    FROM fields
), parsed AS (
    SELECT file_name, line_no, line, n, category_text,
        CASE
            WHEN regexp_full_match(pt, '[+-]?NaN') THEN 'NaN'::DOUBLE
            WHEN regexp_full_match(pt, '\+?Infinity') THEN 'Infinity'::DOUBLE
            WHEN regexp_full_match(pt, '-Infinity') THEN '-Infinity'::DOUBLE
            WHEN regexp_full_match(pt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?')
                THEN TRY_CAST(regexp_replace(pt, '[fFdD]$', '') AS DOUBLE)
            WHEN regexp_full_match(pt, '[+-]?0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?')
                THEN (CASE WHEN starts_with(pt, '-') THEN -1.0 ELSE 1.0 END)
                     * TRY_CAST('0x' || regexp_extract(pt, '0[xX]([0-9a-fA-F]*)', 1)
                                     || regexp_extract(pt, '\.([0-9a-fA-F]*)', 1) || '0' AS UHUGEINT)::DOUBLE
                     / pow(16, length(regexp_extract(pt, '\.([0-9a-fA-F]*)', 1)) + 1)
                     * pow(2, CAST(regexp_extract(pt, '[pP]([+-]?[0-9]+)', 1) AS INTEGER))
        END AS price,
        CASE WHEN regexp_full_match(qt, '[+-]?[0-9]+') THEN TRY_CAST(qt AS BIGINT) END AS quantity
    FROM texts
)
SELECT file_name, line_no, line,
    CASE
        WHEN line = '' OR starts_with(line, 'transaction_id') THEN 'skipped'
        WHEN n < 5 THEN 'too_few_fields'
        WHEN price IS NULL OR quantity IS NULL THEN 'bad_number'
        ELSE 'valid'
    END AS outcome,
    category_text AS category, price, quantity
FROM parsed
"""


def _over_classified(body: str) -> str:
    return f"WITH classified AS ({CLASSIFIED_LINES_SQL})\n{body}"


# Trimmed non-blank, non-header lines.
CLEAN_LINES_SQL = _over_classified(
    "SELECT file_name, line_no, line AS value FROM classified WHERE outcome <> 'skipped'"
)

# Valid lines, typed.
PARSED_SALES_SQL = _over_classified(
    "SELECT file_name, line_no, category, price, quantity FROM classified WHERE outcome = 'valid'"
)

# Rejected lines with their reason.
REJECTED_LINES_SQL = _over_classified(
    "SELECT file_name, line_no, line, outcome AS reason FROM classified "
    "WHERE outcome IN ('too_few_fields', 'bad_number')"
)

# Unrounded revenue of each valid line.
LINE_REVENUE_SQL = _over_classified(
    "SELECT file_name, line_no, category, price * quantity AS revenue, quantity "
    "FROM classified WHERE outcome = 'valid'"
)

# Rejected line count per reason.
REJECT_REASON_COUNTS_SQL = _over_classified(
    "SELECT outcome AS reason, count(*) AS n_lines FROM classified "
    "WHERE outcome IN ('too_few_fields', 'bad_number') GROUP BY outcome"
)

# Per listed file: lines read, skipped, valid and rejected.
FILE_LINE_ACCOUNTING_SQL = _over_classified(
    """SELECT f.file_name, f.landed_at,
       count(c.line_no) AS n_lines,
       count(*) FILTER (WHERE c.outcome = 'skipped') AS n_skipped,
       count(*) FILTER (WHERE c.outcome = 'valid') AS n_valid,
       count(*) FILTER (WHERE c.outcome IN ('too_few_fields', 'bad_number')) AS n_rejected
FROM landed_files f LEFT JOIN classified c USING (file_name)
GROUP BY f.file_name, f.landed_at"""
)

_TOTALS = (
    "SELECT category, sum(price * quantity) AS revenue, CAST(sum(quantity) AS BIGINT) AS quantity "
    "FROM classified WHERE outcome = 'valid' GROUP BY category"
)

# Unrounded per-category totals (also what merging per-file partials must give).
CATEGORY_TOTALS_SQL = _over_classified(_TOTALS)

# Unrounded per-file, per-category partial totals.
FILE_CATEGORY_TOTALS_SQL = _over_classified(
    "SELECT file_name, category, sum(price * quantity) AS revenue, CAST(sum(quantity) AS BIGINT) AS quantity "
    "FROM classified WHERE outcome = 'valid' GROUP BY file_name, category"
)

# Per-file partials collapsed by category and revenue rounded to cents.
COLLAPSED_TOTALS_SQL = _over_classified(
    """SELECT category, round(revenue, 2) AS revenue, CAST(sum(quantity) AS BIGINT) AS quantity
FROM (SELECT file_name, category, sum(price * quantity) AS revenue, sum(quantity) AS quantity
      FROM classified WHERE outcome = 'valid' GROUP BY file_name, category)
GROUP BY category, round(revenue, 2)"""
)

_SORTED = f"""SELECT category, round(revenue, 2) AS revenue, quantity,
       row_number() OVER (ORDER BY round(revenue, 2) DESC, category ASC) AS pos
FROM ({_TOTALS})"""

# Category totals in report order with their 1-based place.
SORTED_TOTALS_SQL = _over_classified(_SORTED)

# Report order without the first row; pos is the place in the full order.
SKIPPED_TOTALS_SQL = _over_classified(f"SELECT * FROM ({_SORTED}) WHERE pos > 1")

_MONEY = (
    "CASE WHEN isnan(revenue) THEN 'NaN' WHEN revenue = 'Infinity'::DOUBLE THEN 'Infinity' "
    "WHEN revenue = '-Infinity'::DOUBLE THEN '-Infinity' "
    "ELSE CAST(CAST(revenue AS DECIMAL(38, 2)) AS VARCHAR) END"
)

# Report text lines in report order.
REPORT_LINES_SQL = _over_classified(
    f"SELECT pos, category || chr(9) || {_MONEY} || chr(9) || CAST(quantity AS VARCHAR) AS value FROM ({_SORTED})"
)

# The saved totals text: one line per category (any order).
TOTALS_TEXT_SQL = _over_classified(
    f"SELECT category || chr(9) || {_MONEY} || chr(9) || CAST(quantity AS VARCHAR) AS value "
    f"FROM (SELECT category, round(revenue, 2) AS revenue, quantity FROM ({_TOTALS}))"
)

# The one-file report read back: categories holding a tab are left out of the file.
REPORT_FILE_SQL = _over_classified(
    f"""SELECT row_number() OVER (ORDER BY pos) AS line_no,
       category || chr(9) || {_MONEY} || chr(9) || CAST(quantity AS VARCHAR) AS value
FROM ({_SORTED}) WHERE NOT contains(category, chr(9))"""
)

# Selectable metric 'sum': unrounded revenue per category.
METRIC_SUM_SQL = _over_classified(
    "SELECT category, sum(price * quantity) AS value FROM classified WHERE outcome = 'valid' GROUP BY category"
)

# Selectable metric 'avg_price': plain mean price per category, taken in decimal
# when every price is finite so that summation order cannot move it.
METRIC_AVG_PRICE_SQL = _over_classified(
    """SELECT category,
       CASE WHEN count(*) FILTER (WHERE NOT isfinite(price)) = 0
            THEN avg(CASE WHEN isfinite(price) THEN CAST(price AS DECIMAL(38, 10)) END)::DOUBLE
            ELSE avg(price) END AS value
FROM classified WHERE outcome = 'valid' GROUP BY category"""
)

_TYPED = (
    "SELECT transaction_id, batch_id, coalesce(category, '') AS category, price * quantity AS revenue, quantity "
    "FROM pos_sales WHERE price IS NOT NULL AND quantity IS NOT NULL"
)

# Till-feed revenue of each usable row.
TYPED_REVENUE_SQL = _TYPED

# Till-feed totals per batch and category.
TYPED_BATCH_TOTALS_SQL = (
    f"SELECT batch_id, category, sum(revenue) AS revenue, CAST(sum(quantity) AS BIGINT) AS quantity "
    f"FROM ({_TYPED}) GROUP BY batch_id, category"
)

# Till-feed category report in report order.
TYPED_SALES_REPORT_SQL = f"""SELECT category, round(revenue, 2) AS revenue, quantity,
       row_number() OVER (ORDER BY round(revenue, 2) DESC, category ASC) AS pos
FROM (SELECT category, sum(revenue) AS revenue, CAST(sum(quantity) AS BIGINT) AS quantity
      FROM ({_TYPED}) GROUP BY category)"""

# Files whose counted lines (as a sorted list) equal another file's.
DUPLICATE_FILES_SQL = _over_classified(
    """, contents AS (
    SELECT file_name, count(*) AS n_lines, string_agg(line, chr(10) ORDER BY line) AS content
    FROM classified WHERE outcome <> 'skipped' GROUP BY file_name
), copies AS (
    SELECT content, min(file_name) AS first_file, count(*) AS n_copies FROM contents GROUP BY content
)
SELECT c.file_name, c.n_lines, g.first_file, g.n_copies
FROM contents c JOIN copies g USING (content) WHERE g.n_copies > 1"""
)

# Totals per business day (from the file name) and category.
BUSINESS_DAY_TOTALS_SQL = _over_classified(
    """SELECT try_strptime(regexp_extract(file_name, 'sales-([0-9]{8})-', 1), '%Y%m%d')::DATE AS business_day,
       category, sum(price * quantity) AS revenue, CAST(sum(quantity) AS BIGINT) AS quantity
FROM classified WHERE outcome = 'valid' GROUP BY ALL"""
)

# Line quality per uploading source (till group).
SOURCE_LINE_QUALITY_SQL = _over_classified(
    """, per_file AS (
    SELECT f.file_name, f.source,
           count(c.line_no) AS n_lines,
           count(*) FILTER (WHERE c.outcome = 'skipped') AS n_skipped,
           count(*) FILTER (WHERE c.outcome = 'valid') AS n_valid,
           count(*) FILTER (WHERE c.outcome IN ('too_few_fields', 'bad_number')) AS n_rejected
    FROM landed_files f LEFT JOIN classified c USING (file_name)
    GROUP BY f.file_name, f.source
)
SELECT source, count(*) AS n_files,
       CAST(sum(n_lines) AS BIGINT) AS n_lines, CAST(sum(n_skipped) AS BIGINT) AS n_skipped,
       CAST(sum(n_valid) AS BIGINT) AS n_valid, CAST(sum(n_rejected) AS BIGINT) AS n_rejected,
       CASE WHEN sum(n_valid) + sum(n_rejected) > 0
            THEN sum(n_rejected) / (sum(n_valid) + sum(n_rejected)) END AS reject_share
FROM per_file GROUP BY source"""
)

# Till-feed transaction ids seen more than once, with their distinct row versions.
REPEATED_TRANSACTIONS_SQL = """SELECT transaction_id, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT (batch_id, product_id, category, price, quantity)) AS BIGINT) AS n_versions
FROM pos_sales GROUP BY transaction_id HAVING count(*) > 1"""

_FINISHED = "outcome = 'valid' AND NOT regexp_matches(file_name, '^[_.]')"

# Text-file totals against till-feed totals per category.
FEED_RECONCILIATION_SQL = _over_classified(
    f""", f AS (
    SELECT category, count(*) AS n, round(sum(price * quantity), 2) AS r, CAST(sum(quantity) AS BIGINT) AS q
    FROM classified WHERE {_FINISHED} GROUP BY category
), t AS (
    SELECT coalesce(category, '') AS category, count(*) AS n, round(sum(price * quantity), 2) AS r, CAST(sum(quantity) AS BIGINT) AS q
    FROM pos_sales WHERE price IS NOT NULL AND quantity IS NOT NULL GROUP BY ALL
)
SELECT category, coalesce(f.n, 0) AS file_rows, coalesce(t.n, 0) AS till_rows,
       coalesce(f.r, 0) AS file_revenue, coalesce(t.r, 0) AS till_revenue,
       round(coalesce(f.r, 0) - coalesce(t.r, 0), 2) AS revenue_diff,
       coalesce(f.q, 0) AS file_quantity, coalesce(t.q, 0) AS till_quantity,
       coalesce(f.q, 0) - coalesce(t.q, 0) AS quantity_diff
FROM f FULL JOIN t USING (category)"""
)

# One row per till transaction: that of its last batch, if there is only one version of it.
CURRENT_SALES_SQL = """WITH versions AS (SELECT DISTINCT * FROM pos_sales),
latest AS (SELECT * FROM versions QUALIFY batch_id = max(batch_id) OVER (PARTITION BY transaction_id))
SELECT * FROM latest QUALIFY count(*) OVER (PARTITION BY transaction_id) = 1"""

# Daily category figures before and after files that landed 48 hours or more after their day began.
LATE_RESTATEMENTS_SQL = _over_classified(
    f""", dated AS (
    SELECT c.*, try_strptime(regexp_extract(file_name, 'sales-([0-9]{{8}})-', 1), '%Y%m%d') AS day, landed_at
    FROM classified c JOIN landed_files USING (file_name) WHERE {_FINISHED}
), marked AS (
    SELECT *, epoch(landed_at) >= epoch(day) + 48 * 3600 AS late FROM dated WHERE day IS NOT NULL
)
SELECT CAST(day AS DATE) AS business_day, category,
       round(coalesce(sum(price * quantity) FILTER (WHERE NOT late), 0), 2) AS published_revenue,
       round(sum(price * quantity), 2) AS restated_revenue,
       CAST(coalesce(sum(quantity) FILTER (WHERE NOT late), 0) AS BIGINT) AS published_quantity,
       CAST(sum(quantity) AS BIGINT) AS restated_quantity
FROM marked GROUP BY day, category HAVING bool_or(late)"""
)

# The ten products with most revenue in each category.
BEST_SELLERS_SQL = _over_classified(
    f""", products AS (
    SELECT category, string_split(line, ',')[2] AS product_id,
           round(sum(price * quantity), 2) AS revenue, CAST(sum(quantity) AS BIGINT) AS quantity
    FROM classified WHERE {_FINISHED} GROUP BY ALL
)
SELECT category, row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id) AS pos,
       product_id, revenue, quantity
FROM products QUALIFY pos <= 10"""
)

# The category report over files whose counted lines, in order, no earlier file has.
REPORT_WITHOUT_RESENDS_SQL = _over_classified(
    f""", contents AS (
    SELECT file_name, list(line ORDER BY line_no) AS content
    FROM classified WHERE outcome <> 'skipped' AND NOT regexp_matches(file_name, '^[_.]') GROUP BY file_name
), kept AS (
    SELECT file_name FROM contents LEFT JOIN landed_files USING (file_name)
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY landed_at NULLS LAST, file_name) = 1
), totals AS (
    SELECT category, round(sum(price * quantity), 2) AS revenue, CAST(sum(quantity) AS BIGINT) AS quantity
    FROM classified JOIN kept USING (file_name) WHERE outcome = 'valid' GROUP BY category
)
SELECT *, row_number() OVER (ORDER BY revenue DESC, category) AS pos FROM totals"""
)


_DAY = "CAST(try_strptime(regexp_extract(file_name, 'sales-([0-9]{8})-', 1), '%Y%m%d') AS DATE)"

# Every valid line of finished files with its day, sender and landing time.
SALES_TABLE_SQL = _over_classified(
    f"""SELECT file_name, line_no, {_DAY} AS business_day, source, landed_at,
       string_split(line, ',')[1] AS transaction_id, string_split(line, ',')[2] AS product_id, category, price, quantity
FROM classified LEFT JOIN landed_files USING (file_name) WHERE {_FINISHED}"""
)

# Each state of the daily category figures, from the landing that made it to the next one.
SALES_HISTORY_SQL = _over_classified(
    f""", landed AS (
    SELECT {_DAY} AS business_day, category, landed_at, sum(price * quantity) AS r, sum(quantity) AS q
    FROM classified JOIN landed_files USING (file_name) WHERE {_FINISHED} GROUP BY ALL
)
SELECT business_day, category, landed_at AS known_from, lead(landed_at) OVER states AS known_until,
       round(sum(r) OVER states, 2) AS revenue, CAST(sum(q) OVER states AS BIGINT) AS quantity
FROM landed WHERE business_day IS NOT NULL
WINDOW states AS (PARTITION BY business_day, category ORDER BY landed_at)"""
)

# Totals for every subset of day, sender and category.
SALES_ROLLUP_SQL = _over_classified(
    f""", known AS (
    SELECT {_DAY} AS business_day, source, category, price * quantity AS r, quantity AS q
    FROM classified LEFT JOIN landed_files USING (file_name) WHERE {_FINISHED}
)
SELECT grouping(business_day) = 0 AS by_day, grouping(source) = 0 AS by_source, grouping(category) = 0 AS by_category,
       business_day, source, category, round(sum(r), 2) AS revenue, CAST(sum(q) AS BIGINT) AS quantity
FROM known GROUP BY CUBE (business_day, source, category) HAVING count(*) > 0"""
)

# Runs of calendar days without a file of a sender.
MISSING_UPLOADS_SQL = f"""WITH sent AS (
    SELECT DISTINCT source, {_DAY} AS day FROM landed_files
    WHERE source IS NOT NULL AND NOT regexp_matches(file_name, '^[_.]') AND {_DAY} IS NOT NULL
), period AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM sent
), missed AS (
    SELECT source, day, day - CAST(row_number() OVER (PARTITION BY source ORDER BY day) AS INTEGER) AS run
    FROM (SELECT DISTINCT source FROM sent) CROSS JOIN period ANTI JOIN sent USING (source, day)
)
SELECT source, min(day) AS first_day, max(day) AS last_day, count(*) AS days FROM missed GROUP BY source, run"""

# Sales of both feeds with the same product, category, price and quantity, paired off one to one.
FEED_LINE_MATCHES_SQL = _over_classified(
    f""", sales AS (
    SELECT string_split(line, ',')[2] AS product_id, category, price, quantity, 1 AS f, 0 AS t FROM classified WHERE {_FINISHED}
    UNION ALL
    SELECT coalesce(CAST(product_id AS VARCHAR), ''), coalesce(category, ''), price, quantity, 0, 1
    FROM pos_sales WHERE price IS NOT NULL AND quantity IS NOT NULL
)
SELECT product_id, category, price, quantity, CAST(least(sum(f), sum(t)) AS BIGINT) AS matched,
       CAST(greatest(sum(f) - sum(t), 0) AS BIGINT) AS file_only, CAST(greatest(sum(t) - sum(f), 0) AS BIGINT) AS till_only
FROM sales GROUP BY ALL"""
)

# Lines priced five times their product's middle price or more, or a fifth of it or less.
PRICE_SLIPS_SQL = _over_classified(
    f""", sales AS (
    SELECT file_name, line_no, string_split(line, ',')[2] AS product_id, price FROM classified WHERE {_FINISHED}
), usual AS (
    SELECT product_id, list_sort(list(price))[(count(*) + 1) // 2] AS usual_price
    FROM sales WHERE price > 0 AND isfinite(price) GROUP BY product_id
)
SELECT file_name, line_no, product_id, price, usual_price FROM sales JOIN usual USING (product_id)
WHERE NOT isnan(price) AND (price >= 5 * usual_price OR 5 * price <= usual_price)"""
)
