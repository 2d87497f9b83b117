-- Price limits of every current bar from its rounded previous close, board and ST flag.
WITH cur AS (
  SELECT d AS date, s AS symbol, preclose, is_st FROM (
    SELECT
      CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN try_strptime(date, '%Y%m%d')::DATE
           ELSE try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE END AS d,
      CASE WHEN contains(trim(symbol), '.') THEN trim(symbol)
           WHEN regexp_matches(trim(symbol), '^(15|16|0|3)') THEN trim(symbol) || '.SZ'
           ELSE trim(symbol) || '.SH' END AS s, ingest_seq, preclose, is_st
    FROM quote_bars) WHERE d IS NOT NULL AND s IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY d, s ORDER BY ingest_seq DESC) = 1),
v AS (
  SELECT date, symbol, round_even((CASE WHEN lower(preclose::VARCHAR) LIKE '%nan%' THEN NULL ELSE preclose END) * 1e4, 0) / 1e4 AS p,
    coalesce(upper(trim(is_st, E' \t\n\r')) IN ('1', 'TRUE', 'Y', 'YES'), false) AS st,
    CASE WHEN contains(symbol, '.') THEN
           CASE WHEN regexp_full_match(split_part(symbol, '.', 1), '[A-Za-z]+')
                THEN substr(symbol, instr(symbol, '.') + 1) ELSE split_part(symbol, '.', 1) END
         ELSE symbol END AS code
  FROM cur)
SELECT date, symbol, p AS preclose, st AS is_st,
  round_even(p * CASE WHEN left(code, 2) IN ('15', '58') THEN 1.2e0 WHEN st THEN 1.05e0 ELSE 1.1e0 END * 1e3, 0) / 1e3 AS limit_up,
  round_even(p * CASE WHEN left(code, 2) IN ('15', '58') THEN 0.8e0 WHEN st THEN 0.95e0 ELSE 0.9e0 END * 1e3, 0) / 1e3 AS limit_down
FROM v
