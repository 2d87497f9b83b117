-- Counts over all deliveries per rule C1..C7 (first failure), with the two volume warnings.
WITH v AS (
  SELECT volume, (CASE WHEN lower(amount::VARCHAR) LIKE '%nan%' THEN NULL ELSE amount END) AS amt,
    (CASE WHEN lower(open::VARCHAR) LIKE '%nan%' THEN NULL ELSE open END) AS o, (CASE WHEN lower(high::VARCHAR) LIKE '%nan%' THEN NULL ELSE high END) AS h, (CASE WHEN lower(low::VARCHAR) LIKE '%nan%' THEN NULL ELSE low END) AS l,
    (CASE WHEN lower(close::VARCHAR) LIKE '%nan%' THEN NULL ELSE close END) AS c, (CASE WHEN lower(preclose::VARCHAR) LIKE '%nan%' THEN NULL ELSE preclose END) AS pre, (CASE WHEN lower(pct_chg::VARCHAR) LIKE '%nan%' THEN NULL ELSE pct_chg END) AS pct,
    symbol, trim(symbol) AS t
  FROM quote_bars),
r AS (
  SELECT *, CASE
    WHEN o IS NULL OR h IS NULL OR l IS NULL OR c IS NULL OR o <= 0 OR h <= 0 OR l <= 0 OR c <= 0 THEN 'C1'
    WHEN coalesce(h < l, false) THEN 'C2'
    WHEN coalesce(volume < 0, false) OR coalesce(amt < 0, false) THEN 'C3'
    WHEN NOT coalesce(regexp_full_match(split_part(symbol, '.', 1), '[0-9]{6}'), false) THEN 'C4'
    WHEN coalesce(abs(pct) > CASE WHEN left(symbol, 2) IN ('15', '58') THEN 20.5e0 ELSE 10.5e0 END, false) THEN 'C5'
    WHEN coalesce(pre > 0 AND abs(pct - (c - pre) / pre * 100) > 1.0e0, false) THEN 'C6'
    WHEN coalesce(o < l, false) OR coalesce(o > h, false) OR coalesce(c < l, false) OR coalesce(c > h, false) THEN 'C7'
  END AS rule FROM v)
SELECT count(*) AS input_count,
  count(*) FILTER (WHERE rule IS NULL) AS pass_count,
  count(*) FILTER (WHERE rule IS NOT NULL) AS drop_count,
  count(*) FILTER (WHERE rule = 'C1') AS c1, count(*) FILTER (WHERE rule = 'C2') AS c2,
  count(*) FILTER (WHERE rule = 'C3') AS c3, count(*) FILTER (WHERE rule = 'C4') AS c4,
  count(*) FILTER (WHERE rule = 'C5') AS c5, count(*) FILTER (WHERE rule = 'C6') AS c6,
  count(*) FILTER (WHERE rule = 'C7') AS c7,
  CASE WHEN bool_and(coalesce(amt = 0, false)) FILTER (WHERE rule IS NULL) THEN 0
       ELSE count(*) FILTER (WHERE rule IS NULL AND coalesce((volume = 0 AND amt > 0) OR (volume > 0 AND amt = 0), false)) END AS w1,
  count(*) FILTER (WHERE rule IS NULL AND volume = 0) AS w2
FROM r
