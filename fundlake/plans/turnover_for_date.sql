-- Traded value of the latest trading day, from each fund's five latest turnover bars.
WITH run AS (
  SELECT coalesce((SELECT max(c.date) FROM trade_calendar c WHERE c.is_open AND c.date BETWEEN m.d - 9 AND m.d), m.d) AS day
  FROM (SELECT max(CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN try_strptime(date, '%Y%m%d')::DATE
                        ELSE try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE END) AS d FROM quote_bars) m),
h AS (
SELECT d AS date, s AS symbol, amount FROM (
  SELECT try_strptime(substr(datetime, 1, 10), '%Y-%m-%d')::DATE AS d,
    trim(code) || CASE WHEN regexp_matches(trim(code), '^(15|16|0|3)') THEN '.SZ' ELSE '.SH' END AS s,
    amount, ingest_seq
  FROM turnover_bars) WHERE d IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY d, s ORDER BY ingest_seq) = 1
),
r AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rk FROM h)
SELECT symbol, amount FROM r WHERE rk <= 5 AND date = (SELECT day FROM run)
