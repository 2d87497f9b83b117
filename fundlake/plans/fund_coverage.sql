-- Per universe fund: stored bar, NAV and premium days and its bar date range.
WITH prev AS (
  SELECT c.date, (SELECT max(c2.date) FROM trade_calendar c2
                  WHERE c2.is_open AND c2.date BETWEEN c.date - 10 AND c.date - 1) AS prev_date
  FROM trade_calendar c WHERE c.is_open),
q AS (
  SELECT ingest_seq, symbol, volume,
    CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN try_strptime(date, '%Y%m%d')::DATE
         ELSE try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE END AS d,
    CASE WHEN contains(trim(symbol), '.') THEN trim(symbol)
         WHEN regexp_matches(trim(symbol), '^(15|16|0|3)') THEN trim(symbol) || '.SZ'
         ELSE trim(symbol) || '.SH' END AS s,
    (CASE WHEN lower(open::VARCHAR) LIKE '%nan%' THEN NULL ELSE open END) AS o, (CASE WHEN lower(high::VARCHAR) LIKE '%nan%' THEN NULL ELSE high END) AS h, (CASE WHEN lower(low::VARCHAR) LIKE '%nan%' THEN NULL ELSE low END) AS l,
    (CASE WHEN lower(close::VARCHAR) LIKE '%nan%' THEN NULL ELSE close END) AS c, (CASE WHEN lower(amount::VARCHAR) LIKE '%nan%' THEN NULL ELSE amount END) AS amt,
    (CASE WHEN lower(preclose::VARCHAR) LIKE '%nan%' THEN NULL ELSE preclose END) AS pre0, (CASE WHEN lower(pct_chg::VARCHAR) LIKE '%nan%' THEN NULL ELSE pct_chg END) AS pct0,
    coalesce(upper(trim(is_st, E' \t\n\r')) IN ('1', 'TRUE', 'Y', 'YES'), false) AS st
  FROM quote_bars),
q2 AS (SELECT * FROM q WHERE d IS NOT NULL AND s IS NOT NULL),
lastc AS (SELECT d, s, c AS prev_close FROM q2 QUALIFY row_number() OVER (PARTITION BY d, s ORDER BY ingest_seq DESC) = 1),
cur AS (SELECT q2.*, prev.prev_date FROM q2 JOIN prev ON q2.d = prev.date),
f1 AS (SELECT cur.*, coalesce(cur.pre0, lastc.prev_close) AS pre
       FROM cur LEFT JOIN lastc ON lastc.d = cur.prev_date AND lastc.s = cur.s),
f2 AS (SELECT *, coalesce(pct0, round_even((c / nullif(pre, 0) - 1) * 100 * 1e4, 0) / 1e4) AS pct,
         CASE WHEN contains(trim(symbol), '.') THEN
                CASE WHEN regexp_full_match(split_part(trim(symbol), '.', 1), '[A-Za-z]+')
                     THEN substr(trim(symbol), instr(trim(symbol), '.') + 1) ELSE split_part(trim(symbol), '.', 1) END
              ELSE trim(symbol) END AS code,
         round_even(pre * 1e4, 0) / 1e4 AS p
       FROM f1),
f3 AS (SELECT *,
         round_even(p * CASE WHEN left(code, 2) IN ('15', '58') THEN 1.2e0 WHEN st THEN 1.05e0 ELSE 1.1e0 END * 1e3, 0) / 1e3 AS up,
         round_even(p * CASE WHEN left(code, 2) IN ('15', '58') THEN 0.8e0 WHEN st THEN 0.95e0 ELSE 0.9e0 END * 1e3, 0) / 1e3 AS dn
       FROM f2),
judged AS (SELECT *, (
    o IS NULL OR h IS NULL OR l IS NULL OR c IS NULL OR o <= 0 OR h <= 0 OR l <= 0 OR c <= 0
    OR coalesce(h < l, false)
    OR coalesce(volume < 0, false) OR coalesce(amt < 0, false)
    OR NOT coalesce(regexp_full_match(split_part(symbol, '.', 1), '[0-9]{6}'), false)
    OR coalesce(abs(pct) > CASE WHEN left(code, 2) IN ('15', '58') THEN 20.5e0 ELSE 10.5e0 END, false)
    OR coalesce(pre > 0 AND abs(pct - (c - pre) / pre * 100) > 1.0e0, false)
    OR coalesce(o < l, false) OR coalesce(o > h, false) OR coalesce(c < l, false) OR coalesce(c > h, false)
    OR (up IS NOT NULL AND dn IS NOT NULL AND (c > up + 0.01e0 OR c < dn - 0.01e0))) AS bad
  FROM f3),
bars AS (SELECT d AS date, s AS symbol, round_even(c * 1e4, 0) / 1e4 AS close FROM judged WHERE NOT bad
         QUALIFY row_number() OVER (PARTITION BY d, s ORDER BY ingest_seq DESC) = 1),
nq AS (
  SELECT ingest_seq, symbol, (CASE WHEN lower(nav::VARCHAR) LIKE '%nan%' THEN NULL ELSE nav END) AS nav,
    CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN try_strptime(date, '%Y%m%d')::DATE
         ELSE try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE END AS d,
    CASE WHEN contains(trim(symbol), '.') THEN trim(symbol)
         WHEN regexp_matches(trim(symbol), '^(15|16|0|3)') THEN trim(symbol) || '.SZ'
         ELSE trim(symbol) || '.SH' END AS s
  FROM nav_quotes),
navs AS (SELECT d AS date, s AS symbol, round_even(nav * 1e6, 0) / 1e6 AS nav FROM nq
         WHERE d IN (SELECT date FROM trade_calendar WHERE is_open)
           AND nav IS NOT NULL AND nav > 0
           AND coalesce(regexp_full_match(split_part(symbol, '.', 1), '[0-9]{6}'), false)
         QUALIFY row_number() OVER (PARTITION BY d, s ORDER BY ingest_seq DESC) = 1),
pr AS (SELECT b.date, b.symbol, b.close, n.nav, round_even((b.close / n.nav - 1) * 100 * 1e4, 0) / 1e4 AS premium_rate
       FROM bars b JOIN navs n USING (date, symbol) WHERE b.close IS NOT NULL AND n.nav > 0),
u AS (
  SELECT DISTINCT substr(code, instr(code, '.') + 1) AS code,
    substr(code, instr(code, '.') + 1) || CASE WHEN starts_with(substr(code, instr(code, '.') + 1), '51') THEN '.SH' ELSE '.SZ' END AS symbol
  FROM fund_master
  WHERE contains(code, '.') AND (
    (split_part(code, '.', 1) = 'sh' AND starts_with(substr(code, instr(code, '.') + 1), '51')) OR
    (split_part(code, '.', 1) = 'sz' AND (starts_with(substr(code, instr(code, '.') + 1), '15') OR starts_with(substr(code, instr(code, '.') + 1), '16'))))),
good AS (SELECT * FROM pr WHERE isfinite(premium_rate) AND abs(premium_rate) <= 50)
SELECT u.symbol,
  (SELECT count(*) FROM bars WHERE bars.symbol = u.symbol) AS bar_days,
  (SELECT count(*) FROM navs WHERE navs.symbol = u.symbol) AS nav_days,
  (SELECT count(*) FROM good WHERE good.symbol = u.symbol) AS premium_days,
  (SELECT min(date) FROM bars WHERE bars.symbol = u.symbol) AS first_bar_date,
  (SELECT max(date) FROM bars WHERE bars.symbol = u.symbol) AS last_bar_date
FROM u
