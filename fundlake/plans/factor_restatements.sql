-- Factor dates whose forward factor a later delivery restated.
WITH f AS (
  SELECT ingest_seq,
    CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN try_strptime(date, '%Y%m%d')::DATE
         ELSE try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE END AS d,
    CASE WHEN contains(symbol, '.') THEN substr(symbol, instr(symbol, '.') + 1) ELSE symbol END AS code,
    round_even(CASE WHEN regexp_full_match(foreAdjustFactor, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                    THEN foreAdjustFactor::DOUBLE END * 1e6, 0) / 1e6 AS fore
  FROM factor_quotes),
ok AS (SELECT d AS date, code || CASE WHEN regexp_matches(code, '^(15|16|0|3)') THEN '.SZ' ELSE '.SH' END AS symbol,
         ingest_seq, fore
       FROM f WHERE d IS NOT NULL AND coalesce(regexp_full_match(code, '[0-9]{6}'), false) AND fore IS NOT NULL)
SELECT date, symbol, arg_min(fore, ingest_seq) AS first_fore, arg_max(fore, ingest_seq) AS last_fore, count(*) AS deliveries
FROM ok GROUP BY date, symbol HAVING min(fore) <> max(fore)
