-- First failed rule of every delivery: C1..C7, BAD_DATE, V1 (limits from the delivered previous close).
WITH v AS (
  SELECT ingest_seq, symbol, date, volume,
    (CASE WHEN lower(open::VARCHAR) LIKE '%nan%' THEN NULL ELSE open END) AS o, (CASE WHEN lower(high::VARCHAR) LIKE '%nan%' THEN NULL ELSE high END) AS h, (CASE WHEN lower(low::VARCHAR) LIKE '%nan%' THEN NULL ELSE low END) AS l,
    (CASE WHEN lower(close::VARCHAR) LIKE '%nan%' THEN NULL ELSE close END) AS c, (CASE WHEN lower(amount::VARCHAR) LIKE '%nan%' THEN NULL ELSE amount END) AS amt,
    (CASE WHEN lower(preclose::VARCHAR) LIKE '%nan%' THEN NULL ELSE preclose END) AS pre, (CASE WHEN lower(pct_chg::VARCHAR) LIKE '%nan%' THEN NULL ELSE pct_chg END) AS pct,
    coalesce(upper(trim(is_st, E' \t\n\r')) IN ('1', 'TRUE', 'Y', 'YES'), false) AS st,
    CASE WHEN contains(trim(symbol), '.') THEN
           CASE WHEN regexp_full_match(split_part(trim(symbol), '.', 1), '[A-Za-z]+')
                THEN substr(trim(symbol), instr(trim(symbol), '.') + 1) ELSE split_part(trim(symbol), '.', 1) END
         ELSE trim(symbol) END AS code,
    CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN try_strptime(date, '%Y%m%d')::DATE
         ELSE try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE END AS d
  FROM quote_bars),
lim AS (
  SELECT *, round_even(pre * 1e4, 0) / 1e4 AS p,
    CASE WHEN coalesce(left(code, 2) IN ('15', '58'), false) THEN 1.2e0 WHEN st THEN 1.05e0 ELSE 1.1e0 END AS mu,
    CASE WHEN coalesce(left(code, 2) IN ('15', '58'), false) THEN 0.8e0 WHEN st THEN 0.95e0 ELSE 0.9e0 END AS md
  FROM v),
lim2 AS (SELECT *, round_even(p * mu * 1e3, 0) / 1e3 AS up, round_even(p * md * 1e3, 0) / 1e3 AS dn FROM lim)
SELECT ingest_seq,
  CASE
    WHEN o IS NULL OR h IS NULL OR l IS NULL OR c IS NULL OR o <= 0 OR h <= 0 OR l <= 0 OR c <= 0 THEN 'C1'
    WHEN coalesce(h < l, false) THEN 'C2'
    WHEN coalesce(volume < 0, false) OR coalesce(amt < 0, false) THEN 'C3'
    WHEN NOT coalesce(regexp_full_match(split_part(symbol, '.', 1), '[0-9]{6}'), false) THEN 'C4'
    WHEN coalesce(abs(pct) > CASE WHEN coalesce(left(code, 2) IN ('15', '58'), false) THEN 20.5e0 ELSE 10.5e0 END, false) THEN 'C5'
    WHEN coalesce(pre > 0 AND abs(pct - (c - pre) / pre * 100) > 1.0e0, false) THEN 'C6'
    WHEN coalesce(o < l, false) OR coalesce(o > h, false) OR coalesce(c < l, false) OR coalesce(c > h, false) THEN 'C7'
    WHEN d IS NULL THEN 'BAD_DATE'
    WHEN up IS NOT NULL AND dn IS NOT NULL AND (c > up + 0.01e0 OR c < dn - 0.01e0) THEN 'V1'
  END AS rule
FROM lim2
