-- Price-band check over deliveries that pass C1..C7 and have a valid date.
WITH v AS (
  SELECT symbol, volume,
    (CASE WHEN lower(open::VARCHAR) LIKE '%nan%' THEN NULL ELSE open END) AS o,
    (CASE WHEN lower(high::VARCHAR) LIKE '%nan%' THEN NULL ELSE high END) AS h,
    (CASE WHEN lower(low::VARCHAR) LIKE '%nan%' THEN NULL ELSE low END) AS l,
    (CASE WHEN lower(close::VARCHAR) LIKE '%nan%' THEN NULL ELSE close END) AS c,
    (CASE WHEN lower(amount::VARCHAR) LIKE '%nan%' THEN NULL ELSE amount END) AS amt,
    (CASE WHEN lower(preclose::VARCHAR) LIKE '%nan%' THEN NULL ELSE preclose END) AS pre,
    (CASE WHEN lower(pct_chg::VARCHAR) LIKE '%nan%' THEN NULL ELSE pct_chg END) AS pct,
    coalesce(upper(trim(is_st, E' \t\n\r')) IN ('1', 'TRUE', 'Y', 'YES'), false) AS st,
    CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN try_strptime(date, '%Y%m%d')::DATE
         ELSE try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE END AS d
  FROM quote_bars),
ok AS (
  SELECT *, round_even(pre * 1e4, 0) / 1e4 AS p FROM v
  WHERE d IS NOT NULL AND NOT (
    o IS NULL OR h IS NULL OR l IS NULL OR c IS NULL OR o <= 0 OR h <= 0 OR l <= 0 OR c <= 0
    OR coalesce(h < l, false) OR coalesce(volume < 0, false) OR coalesce(amt < 0, false)
    OR NOT coalesce(regexp_full_match(split_part(symbol, '.', 1), '[0-9]{6}'), false)
    OR coalesce(abs(pct) > CASE WHEN left(symbol, 2) IN ('15', '58') THEN 20.5e0 ELSE 10.5e0 END, false)
    OR coalesce(pre > 0 AND abs(pct - (c - pre) / pre * 100) > 1.0e0, false)
    OR coalesce(o < l, false) OR coalesce(o > h, false) OR coalesce(c < l, false) OR coalesce(c > h, false))),
lim AS (
  SELECT *,
    round_even(p * CASE WHEN left(symbol, 2) IN ('15', '58') THEN 1.2e0 WHEN st THEN 1.05e0 ELSE 1.1e0 END * 1e3, 0) / 1e3 AS up,
    round_even(p * CASE WHEN left(symbol, 2) IN ('15', '58') THEN 0.8e0 WHEN st THEN 0.95e0 ELSE 0.9e0 END * 1e3, 0) / 1e3 AS dn
  FROM ok),
agg AS (SELECT count(*) AS input_count,
  count(*) FILTER (WHERE up IS NOT NULL AND dn IS NOT NULL AND (c > up + 0.01e0 OR c < dn - 0.01e0)) AS v1_count FROM lim)
SELECT input_count, input_count - v1_count AS pass_count, v1_count AS drop_count, v1_count FROM agg
