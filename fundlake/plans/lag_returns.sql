-- Previous close and percent change from the preceding current bar per symbol.
WITH cur AS (
  SELECT d AS date, s AS symbol, close FROM (
    SELECT
      CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN try_strptime(date, '%Y%m%d')::DATE
           ELSE try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE END AS d,
      CASE WHEN contains(trim(symbol), '.') THEN trim(symbol)
           WHEN regexp_matches(trim(symbol), '^(15|16|0|3)') THEN trim(symbol) || '.SZ'
           ELSE trim(symbol) || '.SH' END AS s, ingest_seq, close
    FROM quote_bars) WHERE d IS NOT NULL AND s IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY d, s ORDER BY ingest_seq DESC) = 1),
l AS (SELECT date, symbol, close, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS preclose FROM cur)
SELECT date, symbol, close, preclose,
  round_even(((CASE WHEN lower(close::VARCHAR) LIKE '%nan%' THEN NULL ELSE close END) / nullif((CASE WHEN lower(preclose::VARCHAR) LIKE '%nan%' THEN NULL ELSE preclose END), 0) - 1) * 100 * 1e4, 0) / 1e4 AS pct_chg
FROM l
