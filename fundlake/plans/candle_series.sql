-- Daily candle data of dimension funds with direction and a name-listing-last date label.
WITH b AS (
WITH qp AS (
  SELECT *,
    CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN try_strptime(date, '%Y%m%d')::DATE
         ELSE try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE END AS d
  FROM quote_bars),
run AS (
  SELECT coalesce((SELECT max(c.date) FROM trade_calendar c WHERE c.is_open AND c.date BETWEEN m.d - 9 AND m.d), m.d) AS day
  FROM (SELECT max(d) AS d FROM qp) m),
prev AS (
  SELECT c.date, (SELECT max(c2.date) FROM trade_calendar c2
                  WHERE c2.is_open AND c2.date BETWEEN c.date - 10 AND c.date - 1) AS prev_date
  FROM trade_calendar c WHERE c.is_open),
q AS (
  SELECT ingest_seq, symbol, volume, d, is_st,
    CASE WHEN contains(trim(symbol), '.') THEN trim(symbol)
         WHEN regexp_matches(trim(symbol), '^(15|16|0|3)') THEN trim(symbol) || '.SZ'
         ELSE trim(symbol) || '.SH' END AS s,
    (CASE WHEN lower(open::VARCHAR) LIKE '%nan%' THEN NULL ELSE open END) AS o,
    (CASE WHEN lower(high::VARCHAR) LIKE '%nan%' THEN NULL ELSE high END) AS h,
    (CASE WHEN lower(low::VARCHAR) LIKE '%nan%' THEN NULL ELSE low END) AS l,
    (CASE WHEN lower(close::VARCHAR) LIKE '%nan%' THEN NULL ELSE close END) AS c,
    (CASE WHEN lower(amount::VARCHAR) LIKE '%nan%' THEN NULL ELSE amount END) AS amt,
    (CASE WHEN lower(preclose::VARCHAR) LIKE '%nan%' THEN NULL ELSE preclose END) AS pre0,
    (CASE WHEN lower(pct_chg::VARCHAR) LIKE '%nan%' THEN NULL ELSE pct_chg END) AS pct0,
    coalesce(upper(trim(is_st, E' \t\n\r')) IN ('1', 'TRUE', 'Y', 'YES'), false) AS st
  FROM qp),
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
surv AS (SELECT * FROM judged WHERE NOT bad QUALIFY row_number() OVER (PARTITION BY d, s ORDER BY ingest_seq DESC) = 1),
th AS (
  SELECT d AS date, s AS symbol, amount FROM (
    SELECT try_strptime(substr(datetime, 1, 10), '%Y-%m-%d')::DATE AS d,
      trim(code) || CASE WHEN regexp_matches(trim(code), '^(15|16|0|3)') THEN '.SZ' ELSE '.SH' END AS s,
      amount, ingest_seq
    FROM turnover_bars) WHERE d IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY d, s ORDER BY ingest_seq) = 1),
tdays AS (SELECT DISTINCT date FROM th)
SELECT surv.d AS date, surv.s AS symbol,
  round_even(o * 1e4, 0) / 1e4 AS open, round_even(h * 1e4, 0) / 1e4 AS high,
  round_even(l * 1e4, 0) / 1e4 AS low, round_even(c * 1e4, 0) / 1e4 AS close,
  coalesce(volume, 0) AS volume,
  CASE WHEN th.symbol IS NOT NULL THEN coalesce(CASE WHEN lower(th.amount::VARCHAR) LIKE '%nan%' THEN NULL ELSE th.amount END, 0.0)
       WHEN tdays.date IS NOT NULL THEN 0.0 ELSE amt END AS amount,
  p AS preclose, round_even(pct * 1e4, 0) / 1e4 AS pct_chg, st AS is_st,
  round_even(p * CASE WHEN left(split_part(surv.s, '.', 1), 2) IN ('15', '58') THEN 1.2e0 WHEN st THEN 1.05e0 ELSE 1.1e0 END * 1e3, 0) / 1e3 AS limit_up,
  round_even(p * CASE WHEN left(split_part(surv.s, '.', 1), 2) IN ('15', '58') THEN 0.8e0 WHEN st THEN 0.95e0 ELSE 0.9e0 END * 1e3, 0) / 1e3 AS limit_down
FROM surv LEFT JOIN th ON th.date = surv.d AND th.symbol = surv.s LEFT JOIN tdays ON tdays.date = surv.d
),
md AS (
WITH m AS (
WITH c AS (SELECT CASE WHEN contains(code, '.') THEN substr(code, instr(code, '.') + 1) ELSE code END AS c, * FROM fund_master)
SELECT trim(c) || CASE WHEN regexp_matches(trim(c), '^(15|16|0|3)') THEN '.SZ' ELSE '.SH' END AS symbol,
  coalesce(name, '') AS name,
  CASE WHEN regexp_full_match(list_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(list_date, '%Y-%m-%d')::DATE END AS list_date,
  CASE WHEN regexp_full_match(delist_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(delist_date, '%Y-%m-%d')::DATE END AS delist_date
FROM c
),
cls AS (
WITH e AS (
  SELECT position, etf_type, unnest(mapping) AS item, generate_subscripts(mapping, 1) AS item_pos
  FROM fund_taxonomy WHERE mapping IS NOT NULL)
SELECT item.code AS symbol, etf_type, coalesce(item.tracking_index, '') AS tracking_index
FROM e WHERE item IS NOT NULL AND item.code IS NOT NULL AND item.code <> ''
QUALIFY row_number() OVER (PARTITION BY item.code ORDER BY position DESC, item_pos DESC) = 1
)
SELECT m.symbol, m.name, coalesce(cls.etf_type, '未分类') AS etf_type, coalesce(cls.tracking_index, '') AS tracking_index,
  m.list_date, m.delist_date
FROM m LEFT JOIN cls ON cls.symbol = m.symbol
WHERE (starts_with(m.symbol, '51') AND ends_with(m.symbol, '.SH'))
   OR ((starts_with(m.symbol, '15') OR starts_with(m.symbol, '16')) AND ends_with(m.symbol, '.SZ'))
),
last AS (SELECT symbol, max(date) AS last_date FROM b GROUP BY symbol)
SELECT b.date, b.symbol, b.open, b.high, b.low, b.close, b.volume,
  CASE WHEN b.close > b.open THEN 'up' WHEN b.close < b.open THEN 'down' END AS direction,
  last.last_date,
  md.name || '-' || coalesce(md.list_date::VARCHAR, '') || '-' || last.last_date::VARCHAR AS label
FROM b JOIN md ON md.symbol = b.symbol JOIN last ON last.symbol = b.symbol
