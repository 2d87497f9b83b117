-- History NAV: latest row per fund-day with a positive NAV, rounded to 6 places.
WITH rows AS (
WITH p AS (
  SELECT ingest_seq, code,
    regexp_extract_all(body, '<tr>\s*<td>([0-9]{4}-[0-9]{2}-[0-9]{2})</td>\s*<td[^>]*>([0-9.]*)</td>\s*<td[^>]*>([0-9.]*)</td>', 1) AS ds,
    regexp_extract_all(body, '<tr>\s*<td>([0-9]{4}-[0-9]{2}-[0-9]{2})</td>\s*<td[^>]*>([0-9.]*)</td>\s*<td[^>]*>([0-9.]*)</td>', 2) AS ns,
    regexp_extract_all(body, '<tr>\s*<td>([0-9]{4}-[0-9]{2}-[0-9]{2})</td>\s*<td[^>]*>([0-9.]*)</td>\s*<td[^>]*>([0-9.]*)</td>', 3) AS acs
  FROM vendor_payloads WHERE dataset = 'nav' AND status = 200),
r AS (SELECT ingest_seq, code, unnest(ds) AS d, unnest(ns) AS n, unnest(acs) AS a FROM p)
SELECT ingest_seq, code, try_strptime(d, '%Y-%m-%d')::DATE AS date,
  CASE WHEN regexp_full_match(n, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN n::DOUBLE END AS nav,
  CASE WHEN regexp_full_match(a, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN a::DOUBLE END AS acc_nav
FROM r WHERE n <> '' AND a <> '' AND try_strptime(d, '%Y-%m-%d') IS NOT NULL
)
SELECT date, trim(code) || CASE WHEN regexp_matches(trim(code), '^(15|16|0|3)') THEN '.SZ' ELSE '.SH' END AS symbol,
  round_even(nav * 1e6, 0) / 1e6 AS nav, round_even(acc_nav * 1e6, 0) / 1e6 AS acc_nav
FROM (SELECT * FROM rows QUALIFY row_number() OVER (PARTITION BY code, date ORDER BY ingest_seq DESC) = 1)
WHERE nav IS NOT NULL AND nav > 0
