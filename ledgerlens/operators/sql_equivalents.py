"""Plain SQL statements of what the ledger jobs compute, for checking them with DuckDB.

Each constant is one query over views named after the tables (`ledger_lines`,
`name_fixes`), with the same default parameters as the job in `plans.ledger_jobs`.
They state the results in the simplest way, one statement each, and are used by the
test suite only.
"""

from __future__ import annotations

# An amount's value: trimmed text that is a plain decimal number, else null.
_TRIMMED = r"regexp_replace(amount, '^\s+|\s+$', '', 'g')"
AMOUNT_VALUE = (
    f"(CASE WHEN regexp_full_match({_TRIMMED}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    f"AND isfinite(TRY_CAST({_TRIMMED} AS DOUBLE)) THEN TRY_CAST({_TRIMMED} AS DOUBLE) END)"
)

_BUSIEST_BUYER = "(SELECT buyer FROM ledger_lines WHERE buyer IS NOT NULL GROUP BY buyer ORDER BY count(*) DESC, buyer LIMIT 1)"
_BUSIEST_VENDOR = "(SELECT vendor FROM ledger_lines WHERE vendor IS NOT NULL GROUP BY vendor ORDER BY count(*) DESC, vendor LIMIT 1)"
_BUSIEST_CATEGORY = (
    "(SELECT category FROM ledger_lines WHERE category IS NOT NULL GROUP BY category ORDER BY count(*) DESC, category LIMIT 1)"
)
_IN_2024 = "payment_date >= DATE '2024-01-01' AND payment_date < DATE '2025-01-01'"

SERIES_YEARS_SQL = f"""
SELECT CAST(year(payment_date) AS INTEGER) AS year, buyer, vendor, category, sum({AMOUNT_VALUE}) AS actual_real
FROM ledger_lines
WHERE payment_date IS NOT NULL AND buyer IS NOT NULL AND vendor IS NOT NULL AND category IS NOT NULL
GROUP BY ALL
"""

YEAR_OVER_YEAR_SQL = f"""
WITH y AS ({SERIES_YEARS_SQL}),
p AS (SELECT *, lag(actual_real) OVER (PARTITION BY buyer, vendor, category ORDER BY year) AS prior_real FROM y)
SELECT year, buyer, vendor, category, actual_real, prior_real,
       actual_real - prior_real AS yoy_real_change,
       CASE WHEN actual_real - prior_real IS NOT NULL AND abs(prior_real) >= 1e-6
            THEN (actual_real - prior_real) / abs(prior_real) END AS yoy_real_pct
FROM p
"""

SCORE_SERIES_SQL = f"""
WITH c AS ({YEAR_OVER_YEAR_SQL}),
s AS (
  SELECT buyer, vendor, category, count(*) AS series_year_count, median(yoy_real_pct) AS median_pct
  FROM c GROUP BY ALL
),
m AS (
  SELECT c.buyer, c.vendor, c.category, median(abs(c.yoy_real_pct - s.median_pct)) AS mad
  FROM c JOIN s USING (buyer, vendor, category) GROUP BY ALL
)
SELECT c.year, c.buyer, c.vendor, c.category, c.actual_real, c.prior_real, c.yoy_real_change, c.yoy_real_pct,
       abs(c.yoy_real_change) AS abs_change_real,
       CASE WHEN c.yoy_real_change > 0 THEN 'increase' WHEN c.yoy_real_change < 0 THEN 'decrease' ELSE 'flat' END
         AS direction,
       coalesce(abs(c.yoy_real_pct), abs(c.yoy_real_change)) AS anomaly_score,
       s.series_year_count, s.median_pct, m.mad,
       CASE WHEN c.yoy_real_pct IS NOT NULL AND m.mad IS NOT NULL AND m.mad <> 0
            THEN 0.6745 * (c.yoy_real_pct - s.median_pct) / m.mad END AS modified_zscore
FROM c JOIN s USING (buyer, vendor, category) JOIN m USING (buyer, vendor, category)
"""

SERIES_STATISTICS_SQL = f"""
SELECT DISTINCT buyer, vendor, category, series_year_count, median_pct, mad FROM ({SCORE_SERIES_SQL})
"""

FLAG_ANOMALIES_SQL = f"""
SELECT year, buyer, vendor, category, actual_real, prior_real, yoy_real_change, yoy_real_pct, abs_change_real,
       direction, anomaly_score
FROM ({SCORE_SERIES_SQL})
WHERE series_year_count >= 4 AND abs(yoy_real_pct) >= 0.25 AND abs(modified_zscore) >= 3.5
  AND abs(prior_real) >= 2000000 AND abs(yoy_real_change) >= 5000000
"""

_RANK_ORDER = (
    "yoy_real_pct IS NULL, anomaly_score DESC NULLS LAST, abs_change_real DESC NULLS LAST, "
    "year ASC NULLS LAST, buyer ASC NULLS LAST, vendor ASC NULLS LAST, category ASC NULLS LAST"
)

RANK_ANOMALIES_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY {_RANK_ORDER}) AS rank, * FROM ({FLAG_ANOMALIES_SQL})
) WHERE rank <= 100
"""

EXPORT_ANOMALIES_SQL = f"""
SELECT row_number() OVER (ORDER BY {_RANK_ORDER}) AS rank, year, buyer, vendor, category, actual_real, prior_real,
       yoy_real_change, yoy_real_pct, direction, anomaly_score
FROM ({FLAG_ANOMALIES_SQL})
"""

ANOMALY_SUMMARY_BY_YEAR_SQL = f"""
SELECT year, count(*) AS flagged, coalesce(sum(abs_change_real), 0) AS abs_change,
       count(*) FILTER (WHERE direction = 'increase') AS increases,
       coalesce(sum(abs_change_real) FILTER (WHERE direction = 'increase'), 0) AS increase_change,
       count(*) FILTER (WHERE direction = 'decrease') AS decreases,
       coalesce(sum(abs_change_real) FILTER (WHERE direction = 'decrease'), 0) AS decrease_change
FROM ({FLAG_ANOMALIES_SQL}) GROUP BY year
"""

ANOMALY_FILTER_VALUES_SQL = f"""
WITH f AS ({FLAG_ANOMALIES_SQL})
SELECT 'year' AS facet, CAST(row_number() OVER (ORDER BY year) AS INTEGER) AS position, CAST(year AS VARCHAR) AS value
FROM (SELECT DISTINCT year FROM f)
UNION ALL
SELECT 'category', CAST(position AS INTEGER), value FROM (
  SELECT row_number() OVER (ORDER BY category) AS position, category AS value
  FROM (SELECT DISTINCT category FROM f WHERE category IS NOT NULL)
) WHERE position <= 1500
"""

FILTER_PAYMENTS_SQL = f"""
SELECT * FROM ledger_lines WHERE {_IN_2024} AND buyer = {_BUSIEST_BUYER}
"""

EXPLORER_TOTALS_SQL = f"""
SELECT count(*) AS row_count, coalesce(sum(v), 0) AS net,
       coalesce(sum(CASE WHEN v > 0 THEN v ELSE 0 END), 0) AS positive,
       coalesce(sum(CASE WHEN v < 0 THEN v ELSE 0 END), 0) AS negative
FROM (SELECT {AMOUNT_VALUE} AS v FROM ledger_lines WHERE {_IN_2024} AND buyer = {_BUSIEST_BUYER})
"""

FACET_COUNTS_SQL = f"""
WITH p AS (
  SELECT buyer, vendor, category,
         buyer = {_BUSIEST_BUYER} AS b_ok, true AS v_ok, category = {_BUSIEST_CATEGORY} AS c_ok
  FROM ledger_lines WHERE {_IN_2024}
)
SELECT 'buyer' AS facet, buyer AS value, count(*) AS row_count FROM p
WHERE buyer IS NOT NULL AND coalesce(v_ok, false) AND coalesce(c_ok, false) GROUP BY buyer
UNION ALL
SELECT 'vendor', vendor, count(*) FROM p
WHERE vendor IS NOT NULL AND coalesce(b_ok, false) AND coalesce(c_ok, false) GROUP BY vendor
UNION ALL
SELECT 'category', category, count(*) FROM p
WHERE category IS NOT NULL AND coalesce(b_ok, false) AND coalesce(v_ok, false) GROUP BY category
"""

AVAILABLE_YEARS_SQL = """
SELECT DISTINCT CAST(year(payment_date) AS INTEGER) AS year FROM ledger_lines WHERE payment_date IS NOT NULL
"""

DIMENSION_VALUES_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY vendor) AS INTEGER) AS position, vendor AS value
  FROM (SELECT DISTINCT vendor FROM ledger_lines WHERE vendor IS NOT NULL)
) WHERE position <= 1500
"""

_RECORD_ORDER = (
    "payment_date DESC NULLS LAST, buyer ASC NULLS LAST, vendor ASC NULLS LAST, category ASC NULLS LAST, "
    "invoice_no ASC NULLS LAST, amount ASC NULLS LAST"
)

NEWEST_RECORDS_PAGE_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY {_RECORD_ORDER}) AS position, *
  FROM ledger_lines WHERE buyer = {_BUSIEST_BUYER}
) WHERE position BETWEEN
  (least(2, greatest(1, CAST(ceil((SELECT count(*) FROM ledger_lines WHERE buyer = {_BUSIEST_BUYER}) / 50) AS BIGINT))) - 1) * 50 + 1
  AND least(2, greatest(1, CAST(ceil((SELECT count(*) FROM ledger_lines WHERE buyer = {_BUSIEST_BUYER}) / 50) AS BIGINT))) * 50
"""

PAGE_INFO_SQL = f"""
SELECT n AS row_count, pages, least(greatest(3, 1), greatest(pages, 1)) AS page
FROM (SELECT n, CAST(ceil(n / 50) AS BIGINT) AS pages
      FROM (SELECT count(*) AS n FROM ledger_lines WHERE buyer = {_BUSIEST_BUYER}))
"""

SEARCH_NAMES_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY vendor) AS INTEGER) AS position, vendor AS name
  FROM (SELECT DISTINCT vendor FROM ledger_lines WHERE vendor IS NOT NULL AND contains(lower(vendor), 'ehf'))
) WHERE position <= 50
"""

REPAIR_NAMES_SQL = """
SELECT l.payment_date, coalesce(b.good_name, l.buyer) AS buyer, coalesce(v.good_name, l.vendor) AS vendor,
       coalesce(c.good_name, l.category) AS category, l.invoice_no, l.amount
FROM ledger_lines l
LEFT JOIN name_fixes b ON l.buyer = b.bad_name
LEFT JOIN name_fixes v ON l.vendor = v.bad_name
LEFT JOIN name_fixes c ON l.category = c.bad_name
"""

AMOUNT_PARSE_FAILURES_SQL = f"""
SELECT amount AS amount_text, count(*) AS line_count FROM ledger_lines
WHERE amount IS NOT NULL AND {AMOUNT_VALUE} IS NULL GROUP BY amount
"""

DRILL_RECORDS_SQL = f"""
SELECT payment_date, buyer AS parent_value, vendor AS child_value, invoice_no, {AMOUNT_VALUE} AS amount
FROM ledger_lines WHERE buyer = {_BUSIEST_BUYER} AND {_IN_2024}
"""

DRILL_YEARLY_TOTALS_SQL = f"""
SELECT CAST(year(payment_date) AS INTEGER) AS year, coalesce(sum({AMOUNT_VALUE}), 0) AS net
FROM ledger_lines WHERE buyer = {_BUSIEST_BUYER} AND payment_date IS NOT NULL GROUP BY 1
"""

DRILL_BREAKDOWN_SQL = f"""
SELECT CAST(position AS INTEGER) AS position, child_value, coalesce(s, 0) AS total, line_count FROM (
  SELECT row_number() OVER (ORDER BY abs(s) DESC NULLS LAST, child_value) AS position, *
  FROM (SELECT vendor AS child_value, sum({AMOUNT_VALUE}) AS s, count(*) AS line_count
        FROM ledger_lines WHERE buyer = {_BUSIEST_BUYER} AND vendor IS NOT NULL GROUP BY vendor)
) WHERE position <= 500
"""

_DRILL_ORDER = (
    "payment_date DESC NULLS LAST, parent_value ASC NULLS LAST, child_value ASC NULLS LAST, "
    "invoice_no ASC NULLS LAST, amount ASC NULLS LAST"
)

DRILL_RECORDS_PAGE_SQL = f"""
WITH r AS (
  SELECT payment_date, buyer AS parent_value, vendor AS child_value, invoice_no, {AMOUNT_VALUE} AS amount
  FROM ledger_lines WHERE buyer = {_BUSIEST_BUYER}
),
p AS (SELECT least(2, greatest(1, CAST(ceil(count(*) / 100) AS BIGINT))) AS page FROM r)
SELECT * FROM (SELECT row_number() OVER (ORDER BY {_DRILL_ORDER}) AS position, * FROM r)
WHERE position BETWEEN ((SELECT page FROM p) - 1) * 100 + 1 AND (SELECT page FROM p) * 100
"""

BREAKDOWN_ALL_PARENTS_SQL = f"""
SELECT parent_value, CAST(position AS INTEGER) AS position, child_value, coalesce(s, 0) AS total, line_count FROM (
  SELECT row_number() OVER (PARTITION BY parent_value ORDER BY abs(s) DESC NULLS LAST, child_value) AS position, *
  FROM (SELECT buyer AS parent_value, vendor AS child_value, sum({AMOUNT_VALUE}) AS s, count(*) AS line_count
        FROM ledger_lines WHERE buyer IS NOT NULL AND vendor IS NOT NULL GROUP BY ALL)
) WHERE position <= 500
"""

YEARLY_TOTALS_ALL_PARENTS_SQL = f"""
SELECT buyer AS parent_value, CAST(year(payment_date) AS INTEGER) AS year, coalesce(sum({AMOUNT_VALUE}), 0) AS net
FROM ledger_lines WHERE buyer IS NOT NULL AND payment_date IS NOT NULL GROUP BY 1, 2
"""

DIMENSION_SUMMARY_SQL = f"""
WITH g AS (
  SELECT coalesce(category, '(empty)') AS label, sum({AMOUNT_VALUE}) AS net, count(*) AS row_count
  FROM ledger_lines GROUP BY 1
)
SELECT * FROM g UNION ALL SELECT NULL, coalesce(sum(net), 0), coalesce(CAST(sum(row_count) AS BIGINT), 0) FROM g
"""

SPENDING_SUMMARIES_SQL = f"""
WITH v AS (SELECT CAST(year(payment_date) AS INTEGER) AS year, buyer, vendor, category, {AMOUNT_VALUE} AS v FROM ledger_lines)
SELECT concat_ws(',', CASE WHEN grouping(year) = 0 THEN 'year' END, CASE WHEN grouping(buyer) = 0 THEN 'buyer' END,
                 CASE WHEN grouping(vendor) = 0 THEN 'vendor' END, CASE WHEN grouping(category) = 0 THEN 'category' END) AS level,
       year, buyer, vendor, category, count(*) AS row_count, count(v) AS amount_count, coalesce(sum(v), 0) AS net,
       coalesce(sum(v) FILTER (WHERE v > 0), 0) AS positive, coalesce(sum(v) FILTER (WHERE v < 0), 0) AS negative
FROM v GROUP BY CUBE (year, buyer, vendor, category)
"""

REPORT_TOTALS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY net DESC NULLS LAST, label ASC NULLS LAST) AS INTEGER) AS position, *
FROM (
  SELECT coalesce(category, '(empty)') AS label, sum(v) AS net,
         coalesce(sum(CASE WHEN v > 0 THEN v ELSE 0 END), 0) AS positive,
         coalesce(sum(CASE WHEN v < 0 THEN v ELSE 0 END), 0) AS negative, count(*) AS row_count
  FROM (SELECT *, {AMOUNT_VALUE} AS v FROM ledger_lines WHERE buyer = {_BUSIEST_BUYER}) GROUP BY 1
)
"""

REPORT_GRAND_TOTAL_SQL = f"""
SELECT coalesce(sum(v), 0) AS net, coalesce(sum(CASE WHEN v > 0 THEN v ELSE 0 END), 0) AS positive,
       coalesce(sum(CASE WHEN v < 0 THEN v ELSE 0 END), 0) AS negative, count(*) AS row_count
FROM (SELECT {AMOUNT_VALUE} AS v FROM ledger_lines WHERE buyer = {_BUSIEST_BUYER})
"""

YEARLY_SERIES_SQL = f"""
SELECT CAST(year(payment_date) AS INTEGER) AS year, buyer AS series, coalesce(sum({AMOUNT_VALUE}), 0) AS net
FROM ledger_lines WHERE category = {_BUSIEST_CATEGORY} AND payment_date IS NOT NULL GROUP BY 1, 2
"""

TOP_SERIES_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, first_year, series) AS INTEGER) AS position,
         series, total, first_year
  FROM (SELECT series, sum(net) AS total, min(year) AS first_year FROM ({YEARLY_SERIES_SQL})
        WHERE series IS NOT NULL GROUP BY series)
) WHERE position <= 12
"""

DENSE_TREND_MATRIX_SQL = f"""
WITH s AS ({YEARLY_SERIES_SQL}), t AS ({TOP_SERIES_SQL}), y AS (SELECT DISTINCT year FROM s)
SELECT t.series, y.year, coalesce(s.net, 0) AS net
FROM t CROSS JOIN y LEFT JOIN s ON s.series = t.series AND s.year = y.year
"""

EXPORT_PAYMENTS_SQL = "SELECT payment_date, buyer, vendor, category, invoice_no, amount FROM ledger_lines"

BY_QUERY = {
    "export_payments": EXPORT_PAYMENTS_SQL,
    "series_years": SERIES_YEARS_SQL,
    "year_over_year": YEAR_OVER_YEAR_SQL,
    "series_statistics": SERIES_STATISTICS_SQL,
    "score_series": SCORE_SERIES_SQL,
    "flag_anomalies": FLAG_ANOMALIES_SQL,
    "build_anomalies": FLAG_ANOMALIES_SQL,
    "rank_anomalies": RANK_ANOMALIES_SQL,
    "export_anomalies": EXPORT_ANOMALIES_SQL,
    "anomaly_summary_by_year": ANOMALY_SUMMARY_BY_YEAR_SQL,
    "anomaly_filter_values": ANOMALY_FILTER_VALUES_SQL,
    "filter_payments": FILTER_PAYMENTS_SQL,
    "explorer_totals": EXPLORER_TOTALS_SQL,
    "facet_counts": FACET_COUNTS_SQL,
    "available_years": AVAILABLE_YEARS_SQL,
    "dimension_values": DIMENSION_VALUES_SQL,
    "newest_records_page": NEWEST_RECORDS_PAGE_SQL,
    "page_info": PAGE_INFO_SQL,
    "search_names": SEARCH_NAMES_SQL,
    "repair_names": REPAIR_NAMES_SQL,
    "amount_parse_failures": AMOUNT_PARSE_FAILURES_SQL,
    "drill_records": DRILL_RECORDS_SQL,
    "drill_yearly_totals": DRILL_YEARLY_TOTALS_SQL,
    "drill_breakdown": DRILL_BREAKDOWN_SQL,
    "drill_records_page": DRILL_RECORDS_PAGE_SQL,
    "breakdown_all_parents": BREAKDOWN_ALL_PARENTS_SQL,
    "yearly_totals_all_parents": YEARLY_TOTALS_ALL_PARENTS_SQL,
    "dimension_summary": DIMENSION_SUMMARY_SQL,
    "spending_summaries": SPENDING_SUMMARIES_SQL,
    "search_saved_names": SEARCH_NAMES_SQL,
    "report_totals": REPORT_TOTALS_SQL,
    "report_grand_total": REPORT_GRAND_TOTAL_SQL,
    "yearly_series": YEARLY_SERIES_SQL,
    "top_series": TOP_SERIES_SQL,
    "dense_trend_matrix": DENSE_TREND_MATRIX_SQL,
}
