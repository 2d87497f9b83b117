-- Typed vendor factors, latest delivery per (date, symbol), rounded to 6 places.
WITH f AS (
  SELECT ingest_seq,
    CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN try_strptime(date, '%Y%m%d')::DATE
         ELSE try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE END AS d,
    CASE WHEN contains(symbol, '.') THEN substr(symbol, instr(symbol, '.') + 1) ELSE symbol END AS code,
    CASE WHEN regexp_full_match(foreAdjustFactor, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN foreAdjustFactor::DOUBLE END AS fore,
    CASE WHEN regexp_full_match(backAdjustFactor, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN backAdjustFactor::DOUBLE END AS back
  FROM factor_quotes)
SELECT d AS date, code || CASE WHEN regexp_matches(code, '^(15|16|0|3)') THEN '.SZ' ELSE '.SH' END AS symbol,
  round_even(fore * 1e6, 0) / 1e6 AS fore_adjust, round_even(back * 1e6, 0) / 1e6 AS back_adjust
FROM f WHERE d IS NOT NULL AND coalesce(regexp_full_match(code, '[0-9]{6}'), false)
QUALIFY row_number() OVER (PARTITION BY d, code ORDER BY ingest_seq DESC) = 1
