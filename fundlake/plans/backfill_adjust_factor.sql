-- History factors for fund-days with raw, forward and backward closes.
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
