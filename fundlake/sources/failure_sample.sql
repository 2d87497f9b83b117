-- The twenty failed requests with the earliest first response.
WITH p AS (
  SELECT dataset, code, adjust, start_date, end_date, page, ingest_seq, status, body,
    CASE WHEN json_valid(body) AND starts_with(trim(body), '{') AND ends_with(trim(body), '}')
         THEN json_extract(body, '$.data.' || CASE WHEN dataset = 'index_bars' THEN replace(code, '.', '')
                                                 ELSE (CASE WHEN left(code, 1) IN ('5', '6') THEN 'sh' ELSE 'sz' END || code) END)
    END AS entry
  FROM vendor_payloads),
l AS (
  SELECT *,
    try_cast(json_extract(entry, '$.day') AS VARCHAR[][]) AS day,
    try_cast(json_extract(entry, '$.' || coalesce(adjust, '') || 'day') AS VARCHAR[][]) AS own
  FROM p),
b AS (
  SELECT *,
    CASE WHEN dataset = 'etf_bars' AND adjust IN ('qfq', 'hfq') THEN coalesce(CASE WHEN len(own) > 0 THEN own END, day, own)
         ELSE day END AS bars,
    dataset = 'etf_bars' AND adjust IN ('qfq', 'hfq') AS close_only
  FROM l),
v AS (
  SELECT *, bars IS NOT NULL AND coalesce(list_bool_and(list_transform(bars, lambda e: coalesce(
      (CASE WHEN close_only THEN len(e) >= 3 AND regexp_full_match(e[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            ELSE len(e) >= 6
              AND regexp_full_match(e[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND regexp_full_match(e[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND regexp_full_match(e[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND regexp_full_match(e[5], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND regexp_full_match(e[6], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') END)
      AND (CASE WHEN regexp_full_match(e[1], '[0-9]{8}') THEN try_strptime(e[1], '%Y%m%d')
                ELSE try_strptime(substr(e[1], 1, 10), '%Y-%m-%d') END) IS NOT NULL, false))), true) AS valid,
    len(list_filter(
      list_zip(
        regexp_extract_all(body, '<tr>\s*<td>([0-9]{4}-[0-9]{2}-[0-9]{2})</td>\s*<td[^>]*>([0-9.]*)</td>\s*<td[^>]*>([0-9.]*)</td>', 1),
        regexp_extract_all(body, '<tr>\s*<td>([0-9]{4}-[0-9]{2}-[0-9]{2})</td>\s*<td[^>]*>([0-9.]*)</td>\s*<td[^>]*>([0-9.]*)</td>', 2),
        regexp_extract_all(body, '<tr>\s*<td>([0-9]{4}-[0-9]{2}-[0-9]{2})</td>\s*<td[^>]*>([0-9.]*)</td>\s*<td[^>]*>([0-9.]*)</td>', 3)),
      lambda r: r[2] <> '' AND r[3] <> '' AND try_strptime(r[1], '%Y-%m-%d') IS NOT NULL)) AS nav_rows
  FROM b),
o AS (
  SELECT dataset, code, adjust, start_date, end_date, page, ingest_seq,
    CASE
      WHEN status <> 200 THEN 'failed'
      WHEN dataset = 'nav' THEN CASE WHEN nav_rows > 0 THEN 'ok' ELSE 'failed' END
      WHEN (dataset = 'etf_bars' AND adjust IN ('', 'qfq', 'hfq')) OR dataset = 'index_bars' THEN
        CASE WHEN valid AND len(bars) > 0 THEN 'ok' WHEN bars IS NOT NULL AND len(bars) = 0 THEN 'empty' ELSE 'failed' END
      ELSE 'failed' END AS outcome
  FROM v),
req AS (
  SELECT dataset, code, adjust, start_date, end_date, page, min(ingest_seq) AS first_seq,
    CASE WHEN bool_or(outcome = 'ok') THEN 'ok' WHEN bool_or(outcome = 'empty') THEN 'empty' ELSE 'failed' END AS outcome
  FROM o GROUP BY ALL)
SELECT dataset, code, adjust, start_date, end_date, page, outcome, first_seq FROM req WHERE outcome <> 'ok'
ORDER BY first_seq LIMIT 20
