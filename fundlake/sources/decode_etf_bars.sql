-- One row per bar of every well-formed unadjusted fund-bar response; a bar is
-- [date, open, close, high, low, volume] as text.
WITH p AS (
  SELECT ingest_seq, code, start_date, end_date,
    CASE WHEN json_valid(body) AND starts_with(trim(body), '{') AND ends_with(trim(body), '}')
         THEN try_cast(json_extract(body, '$.data.' || (CASE WHEN left(code, 1) IN ('5', '6') THEN 'sh' ELSE 'sz' END || code) || '.day') AS VARCHAR[][])
    END AS bars
  FROM vendor_payloads WHERE dataset = 'etf_bars' AND adjust = '' AND status = 200),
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
