-- Daily traded value per fund, first delivery of each bar kept.
SELECT d AS date, s AS symbol, amount FROM (
  SELECT try_strptime(substr(datetime, 1, 10), '%Y-%m-%d')::DATE AS d,
    trim(code) || CASE WHEN regexp_matches(trim(code), '^(15|16|0|3)') THEN '.SZ' ELSE '.SH' END AS s,
    amount, ingest_seq
  FROM turnover_bars) WHERE d IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY d, s ORDER BY ingest_seq) = 1
