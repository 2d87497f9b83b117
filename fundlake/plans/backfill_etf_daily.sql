-- History fund bars: latest bar per fund-day, previous row close, rules C1..C7, standardized.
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
