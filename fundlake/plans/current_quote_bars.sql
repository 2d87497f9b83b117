-- Latest delivery per (parsed trade date, normalized symbol), values as delivered.
WITH p AS (
  SELECT
    CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN try_strptime(date, '%Y%m%d')::DATE
         ELSE try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE END AS d,
    CASE WHEN contains(trim(symbol), '.') THEN trim(symbol)
         WHEN regexp_matches(trim(symbol), '^(15|16|0|3)') THEN trim(symbol) || '.SZ'
         ELSE trim(symbol) || '.SH' END AS s,
    ingest_seq, open, high, low, close, volume, amount, preclose, pct_chg, is_st
  FROM quote_bars)
SELECT d AS date, s AS symbol, ingest_seq, open, high, low, close, volume, amount, preclose, pct_chg, is_st
FROM p WHERE d IS NOT NULL AND s IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY d, s ORDER BY ingest_seq DESC) = 1
