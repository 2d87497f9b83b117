-- Rows per exported symbol file of the five rebuilt fact tables.
WITH t_etf_daily AS (
WITH bars AS (
WITH latest AS (
SELECT * FROM (
WITH p AS (
  SELECT ingest_seq, code, start_date, end_date,
    CASE WHEN json_valid(body) AND starts_with(trim(body), '{') AND ends_with(trim(body), '}')
         THEN try_cast(json_extract(body, '$.data.' || (CASE WHEN left(code, 1) IN ('5', '6') THEN 'sh' ELSE 'sz' END || code) || '.day') AS VARCHAR[][])
    END AS bars
  FROM vendor_payloads WHERE dataset = 'etf_bars' AND adjust = '' AND status = 200 AND start_date < end_date),
ok AS (
  SELECT ingest_seq, code, CASE WHEN start_date = end_date THEN bars[1:1] ELSE bars END AS bars
  FROM p
  WHERE bars IS NOT NULL AND len(bars) > 0 AND list_bool_and(list_transform(bars, lambda e: coalesce(
    len(e) >= 6
    AND regexp_full_match(e[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(e[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(e[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(e[5], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(e[6], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND (CASE WHEN regexp_full_match(e[1], '[0-9]{8}') THEN try_strptime(e[1], '%Y%m%d')
              ELSE try_strptime(substr(e[1], 1, 10), '%Y-%m-%d') END) IS NOT NULL, false)))),
rows AS (SELECT ingest_seq, code, unnest(bars) AS e FROM ok)
SELECT ingest_seq, code,
  (CASE WHEN regexp_full_match(e[1], '[0-9]{8}') THEN try_strptime(e[1], '%Y%m%d')
        ELSE try_strptime(substr(e[1], 1, 10), '%Y-%m-%d') END)::DATE AS date,
  e[2]::DOUBLE AS open, e[4]::DOUBLE AS high, e[5]::DOUBLE AS low, e[3]::DOUBLE AS close,
  trunc(e[6]::DOUBLE)::BIGINT AS volume, 0.0::DOUBLE AS amount
FROM rows
) QUALIFY row_number() OVER (PARTITION BY code, date ORDER BY ingest_seq DESC) = 1
),
lagged AS (SELECT *, lag(close) OVER (PARTITION BY code ORDER BY date) AS pre FROM latest),
r AS (SELECT *, round_even((close / nullif(pre, 0) - 1) * 100 * 1e4, 0) / 1e4 AS pct FROM lagged),
ok AS (
  SELECT * FROM r WHERE NOT (
    open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR open <= 0 OR high <= 0 OR low <= 0 OR close <= 0
    OR coalesce(high < low, false) OR coalesce(volume < 0, false)
    OR NOT coalesce(regexp_full_match(split_part(code, '.', 1), '[0-9]{6}'), false)
    OR coalesce(abs(pct) > CASE WHEN left(code, 2) IN ('15', '58') THEN 20.5e0 ELSE 10.5e0 END, false)
    OR coalesce(pre > 0 AND abs(pct - (close - pre) / pre * 100) > 1.0e0, false)
    OR coalesce(open < low, false) OR coalesce(open > high, false) OR coalesce(close < low, false) OR coalesce(close > high, false))),
s AS (SELECT *, round_even(pre * 1e4, 0) / 1e4 AS p FROM ok)
SELECT date, trim(code) || CASE WHEN regexp_matches(trim(code), '^(15|16|0|3)') THEN '.SZ' ELSE '.SH' END AS symbol,
  round_even(open * 1e4, 0) / 1e4 AS open, round_even(high * 1e4, 0) / 1e4 AS high, round_even(low * 1e4, 0) / 1e4 AS low, round_even(close * 1e4, 0) / 1e4 AS close,
  coalesce(volume, 0) AS volume, 0.0::DOUBLE AS amount, p AS preclose, round_even(pct * 1e4, 0) / 1e4 AS pct_chg, false AS is_st,
  round_even(p * CASE WHEN left(code, 2) IN ('15', '58') THEN 1.2e0 ELSE 1.1e0 END * 1e3, 0) / 1e3 AS limit_up,
  round_even(p * CASE WHEN left(code, 2) IN ('15', '58') THEN 0.8e0 ELSE 0.9e0 END * 1e3, 0) / 1e3 AS limit_down
FROM s
),
th AS (
  SELECT d AS date, s AS symbol, amount FROM (
    SELECT try_strptime(substr(datetime, 1, 10), '%Y-%m-%d')::DATE AS d,
      trim(code) || CASE WHEN regexp_matches(trim(code), '^(15|16|0|3)') THEN '.SZ' ELSE '.SH' END AS s, amount, ingest_seq
    FROM turnover_bars) WHERE d IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY d, s ORDER BY ingest_seq) = 1)
SELECT b.date, b.symbol, b.open, b.high, b.low, b.close, b.volume,
  CASE WHEN b.amount = 0.0 AND th.amount > 0 THEN th.amount ELSE b.amount END AS amount,
  b.preclose, b.pct_chg, b.is_st, b.limit_up, b.limit_down
FROM bars b LEFT JOIN th ON th.date = b.date AND th.symbol = b.symbol
),
t_index_daily AS (
WITH rows AS (
WITH p AS (
  SELECT ingest_seq, substr(code, instr(code, '.') + 1) AS code, start_date, end_date,
    CASE WHEN json_valid(body) AND starts_with(trim(body), '{') AND ends_with(trim(body), '}')
         THEN try_cast(json_extract(body, '$.data.' || replace(code, '.', '') || '.day') AS VARCHAR[][])
    END AS bars
  FROM vendor_payloads WHERE dataset = 'index_bars' AND status = 200),
ok AS (
  SELECT ingest_seq, code, CASE WHEN start_date = end_date THEN bars[1:1] ELSE bars END AS bars
  FROM p
  WHERE bars IS NOT NULL AND len(bars) > 0 AND list_bool_and(list_transform(bars, lambda e: coalesce(
    len(e) >= 6
    AND regexp_full_match(e[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(e[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(e[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(e[5], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(e[6], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND (CASE WHEN regexp_full_match(e[1], '[0-9]{8}') THEN try_strptime(e[1], '%Y%m%d')
              ELSE try_strptime(substr(e[1], 1, 10), '%Y-%m-%d') END) IS NOT NULL, false)))),
rows AS (SELECT ingest_seq, code, unnest(bars) AS e FROM ok)
SELECT ingest_seq, code,
  (CASE WHEN regexp_full_match(e[1], '[0-9]{8}') THEN try_strptime(e[1], '%Y%m%d')
        ELSE try_strptime(substr(e[1], 1, 10), '%Y-%m-%d') END)::DATE AS date,
  e[2]::DOUBLE AS open, e[4]::DOUBLE AS high, e[5]::DOUBLE AS low, e[3]::DOUBLE AS close,
  trunc(e[6]::DOUBLE)::BIGINT AS volume, 0.0::DOUBLE AS amount
FROM rows
),
latest AS (SELECT * FROM rows QUALIFY row_number() OVER (PARTITION BY code, date ORDER BY ingest_seq DESC) = 1)
SELECT date, code || CASE WHEN starts_with(code, '399') THEN '.SZ' ELSE '.SH' END AS symbol,
  round_even(open * 1e4, 0) / 1e4 AS open, round_even(high * 1e4, 0) / 1e4 AS high, round_even(low * 1e4, 0) / 1e4 AS low, round_even(close * 1e4, 0) / 1e4 AS close,
  volume, 0.0::DOUBLE AS amount
FROM latest WHERE NOT (
  open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR open <= 0 OR high <= 0 OR low <= 0 OR close <= 0
  OR coalesce(high < low, false) OR coalesce(volume < 0, false)
  OR NOT coalesce(regexp_full_match(split_part(code, '.', 1), '[0-9]{6}'), false)
  OR coalesce(open < low, false) OR coalesce(open > high, false) OR coalesce(close < low, false) OR coalesce(close > high, false))
),
t_adjust_factor AS (
WITH closes AS (
WITH p AS (
  SELECT ingest_seq, code, adjust, start_date, end_date,
    CASE WHEN json_valid(body) AND starts_with(trim(body), '{') AND ends_with(trim(body), '}')
         THEN json_extract(body, '$.data.' || (CASE WHEN left(code, 1) IN ('5', '6') THEN 'sh' ELSE 'sz' END || code)) END AS entry
  FROM vendor_payloads WHERE dataset = 'etf_bars' AND status = 200),
l AS (
  SELECT *,
    try_cast(json_extract(entry, '$.day') AS VARCHAR[][]) AS day,
    try_cast(json_extract(entry, '$.' || adjust || 'day') AS VARCHAR[][]) AS own
  FROM p),
c AS (
  SELECT ingest_seq, code, adjust, start_date, end_date,
    CASE WHEN adjust IN ('qfq', 'hfq') THEN coalesce(CASE WHEN len(own) > 0 THEN own END, day, own) ELSE day END AS bars
  FROM l),
ok AS (
  SELECT ingest_seq, code, adjust, CASE WHEN start_date = end_date THEN bars[1:1] ELSE bars END AS bars
  FROM c
  WHERE bars IS NOT NULL AND len(bars) > 0 AND list_bool_and(list_transform(bars, lambda e: coalesce(
    len(e) >= 3
    AND regexp_full_match(e[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND (CASE WHEN regexp_full_match(e[1], '[0-9]{8}') THEN try_strptime(e[1], '%Y%m%d')
              ELSE try_strptime(substr(e[1], 1, 10), '%Y-%m-%d') END) IS NOT NULL, false)))),
rows AS (SELECT ingest_seq, code, adjust, unnest(bars) AS e FROM ok)
SELECT (CASE WHEN regexp_full_match(e[1], '[0-9]{8}') THEN try_strptime(e[1], '%Y%m%d')
             ELSE try_strptime(substr(e[1], 1, 10), '%Y-%m-%d') END)::DATE AS date,
  code, adjust, e[3]::DOUBLE AS close
FROM rows
QUALIFY row_number() OVER (PARTITION BY code, adjust, date ORDER BY ingest_seq DESC) = 1
),
w AS (SELECT code, date, max(close) FILTER (WHERE adjust = '') AS raw, max(close) FILTER (WHERE adjust = 'qfq') AS qfq,
        max(close) FILTER (WHERE adjust = 'hfq') AS hfq FROM closes GROUP BY code, date)
SELECT date, trim(code) || CASE WHEN regexp_matches(trim(code), '^(15|16|0|3)') THEN '.SZ' ELSE '.SH' END AS symbol,
  round_even(qfq / raw * 1e6, 0) / 1e6 AS fore_adjust, round_even(hfq / raw * 1e6, 0) / 1e6 AS back_adjust
FROM w WHERE raw IS NOT NULL AND raw <> 0 AND qfq IS NOT NULL AND hfq IS NOT NULL
  AND isfinite(qfq / raw) AND isfinite(hfq / raw)
),
t_etf_nav AS (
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
),
t_etf_premium AS (
WITH bars AS (
WITH latest AS (
SELECT * FROM (
WITH p AS (
  SELECT ingest_seq, code, start_date, end_date,
    CASE WHEN json_valid(body) AND starts_with(trim(body), '{') AND ends_with(trim(body), '}')
         THEN try_cast(json_extract(body, '$.data.' || (CASE WHEN left(code, 1) IN ('5', '6') THEN 'sh' ELSE 'sz' END || code) || '.day') AS VARCHAR[][])
    END AS bars
  FROM vendor_payloads WHERE dataset = 'etf_bars' AND adjust = '' AND status = 200 AND start_date < end_date),
ok AS (
  SELECT ingest_seq, code, CASE WHEN start_date = end_date THEN bars[1:1] ELSE bars END AS bars
  FROM p
  WHERE bars IS NOT NULL AND len(bars) > 0 AND list_bool_and(list_transform(bars, lambda e: coalesce(
    len(e) >= 6
    AND regexp_full_match(e[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(e[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(e[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(e[5], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(e[6], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND (CASE WHEN regexp_full_match(e[1], '[0-9]{8}') THEN try_strptime(e[1], '%Y%m%d')
              ELSE try_strptime(substr(e[1], 1, 10), '%Y-%m-%d') END) IS NOT NULL, false)))),
rows AS (SELECT ingest_seq, code, unnest(bars) AS e FROM ok)
SELECT ingest_seq, code,
  (CASE WHEN regexp_full_match(e[1], '[0-9]{8}') THEN try_strptime(e[1], '%Y%m%d')
        ELSE try_strptime(substr(e[1], 1, 10), '%Y-%m-%d') END)::DATE AS date,
  e[2]::DOUBLE AS open, e[4]::DOUBLE AS high, e[5]::DOUBLE AS low, e[3]::DOUBLE AS close,
  trunc(e[6]::DOUBLE)::BIGINT AS volume, 0.0::DOUBLE AS amount
FROM rows
) QUALIFY row_number() OVER (PARTITION BY code, date ORDER BY ingest_seq DESC) = 1
),
lagged AS (SELECT *, lag(close) OVER (PARTITION BY code ORDER BY date) AS pre FROM latest),
r AS (SELECT *, round_even((close / nullif(pre, 0) - 1) * 100 * 1e4, 0) / 1e4 AS pct FROM lagged),
ok AS (
  SELECT * FROM r WHERE NOT (
    open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR open <= 0 OR high <= 0 OR low <= 0 OR close <= 0
    OR coalesce(high < low, false) OR coalesce(volume < 0, false)
    OR NOT coalesce(regexp_full_match(split_part(code, '.', 1), '[0-9]{6}'), false)
    OR coalesce(abs(pct) > CASE WHEN left(code, 2) IN ('15', '58') THEN 20.5e0 ELSE 10.5e0 END, false)
    OR coalesce(pre > 0 AND abs(pct - (close - pre) / pre * 100) > 1.0e0, false)
    OR coalesce(open < low, false) OR coalesce(open > high, false) OR coalesce(close < low, false) OR coalesce(close > high, false))),
s AS (SELECT *, round_even(pre * 1e4, 0) / 1e4 AS p FROM ok)
SELECT date, trim(code) || CASE WHEN regexp_matches(trim(code), '^(15|16|0|3)') THEN '.SZ' ELSE '.SH' END AS symbol,
  round_even(open * 1e4, 0) / 1e4 AS open, round_even(high * 1e4, 0) / 1e4 AS high, round_even(low * 1e4, 0) / 1e4 AS low, round_even(close * 1e4, 0) / 1e4 AS close,
  coalesce(volume, 0) AS volume, 0.0::DOUBLE AS amount, p AS preclose, round_even(pct * 1e4, 0) / 1e4 AS pct_chg, false AS is_st,
  round_even(p * CASE WHEN left(code, 2) IN ('15', '58') THEN 1.2e0 ELSE 1.1e0 END * 1e3, 0) / 1e3 AS limit_up,
  round_even(p * CASE WHEN left(code, 2) IN ('15', '58') THEN 0.8e0 ELSE 0.9e0 END * 1e3, 0) / 1e3 AS limit_down
FROM s
),
navs AS (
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
),
pr AS (SELECT b.date, b.symbol, b.close, n.nav, round_even((b.close / n.nav - 1) * 100 * 1e4, 0) / 1e4 AS premium_rate
       FROM bars b JOIN navs n USING (date, symbol) WHERE b.close IS NOT NULL AND n.nav > 0)
SELECT * FROM pr WHERE isfinite(premium_rate) AND abs(premium_rate) <= 50
)
SELECT 'etf_daily' AS table_name, replace(replace(symbol, '.', '_'), ':', '_') AS file_key, count(*) AS record_count FROM t_etf_daily GROUP BY 2
UNION ALL
SELECT 'index_daily' AS table_name, replace(replace(symbol, '.', '_'), ':', '_') AS file_key, count(*) AS record_count FROM t_index_daily GROUP BY 2
UNION ALL
SELECT 'adjust_factor' AS table_name, replace(replace(symbol, '.', '_'), ':', '_') AS file_key, count(*) AS record_count FROM t_adjust_factor GROUP BY 2
UNION ALL
SELECT 'etf_nav' AS table_name, replace(replace(symbol, '.', '_'), ':', '_') AS file_key, count(*) AS record_count FROM t_etf_nav GROUP BY 2
UNION ALL
SELECT 'etf_premium' AS table_name, replace(replace(symbol, '.', '_'), ':', '_') AS file_key, count(*) AS record_count FROM t_etf_premium GROUP BY 2
