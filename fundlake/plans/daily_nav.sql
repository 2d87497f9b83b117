-- NAV refresh for the latest trading day of the quote feed.
WITH run AS (
  SELECT coalesce((SELECT max(c.date) FROM trade_calendar c WHERE c.is_open AND c.date BETWEEN m.d - 9 AND m.d), m.d) AS day
  FROM (SELECT max(CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN try_strptime(date, '%Y%m%d')::DATE
                        ELSE try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE END) AS d FROM quote_bars) m),
nq AS (
  SELECT ingest_seq, symbol,
    (CASE WHEN lower(nav::VARCHAR) LIKE '%nan%' THEN NULL ELSE nav END) AS nav,
    (CASE WHEN lower(acc_nav::VARCHAR) LIKE '%nan%' THEN NULL ELSE acc_nav END) AS acc_nav,
    CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN try_strptime(date, '%Y%m%d')::DATE
         ELSE try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE END AS d,
    CASE WHEN contains(trim(symbol), '.') THEN trim(symbol)
         WHEN regexp_matches(trim(symbol), '^(15|16|0|3)') THEN trim(symbol) || '.SZ'
         ELSE trim(symbol) || '.SH' END AS s
  FROM nav_quotes)
SELECT d AS date, s AS symbol, round_even(nav * 1e6, 0) / 1e6 AS nav, round_even(acc_nav * 1e6, 0) / 1e6 AS acc_nav
FROM nq
WHERE d = (SELECT day FROM run) AND d IN (SELECT date FROM trade_calendar WHERE is_open)
  AND nav IS NOT NULL AND nav > 0 AND coalesce(regexp_full_match(split_part(symbol, '.', 1), '[0-9]{6}'), false)
QUALIFY row_number() OVER (PARTITION BY d, s ORDER BY ingest_seq DESC) = 1
