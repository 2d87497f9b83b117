-- Index refresh for the latest trading day of the quote feed, configured indices only.
WITH run AS (
  SELECT coalesce((SELECT max(c.date) FROM trade_calendar c WHERE c.is_open AND c.date BETWEEN m.d - 9 AND m.d), m.d) AS day
  FROM (SELECT max(CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN try_strptime(date, '%Y%m%d')::DATE
                        ELSE try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE END) AS d FROM quote_bars) m),
cfg AS (SELECT DISTINCT CASE WHEN contains(trim(index_id, E' \t\n\r'), '.')
                             THEN substr(trim(index_id, E' \t\n\r'), instr(trim(index_id, E' \t\n\r'), '.') + 1)
                             ELSE trim(index_id, E' \t\n\r') END AS code FROM tracked_indices),
ib AS (
  SELECT ingest_seq, symbol, volume, amount,
    CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN try_strptime(date, '%Y%m%d')::DATE
         ELSE try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE END AS d,
    CASE WHEN contains(trim(symbol), '.') THEN substr(trim(symbol), instr(trim(symbol), '.') + 1) ELSE trim(symbol) END AS code,
    (CASE WHEN lower(open::VARCHAR) LIKE '%nan%' THEN NULL ELSE open END) AS o,
    (CASE WHEN lower(high::VARCHAR) LIKE '%nan%' THEN NULL ELSE high END) AS h,
    (CASE WHEN lower(low::VARCHAR) LIKE '%nan%' THEN NULL ELSE low END) AS l,
    (CASE WHEN lower(close::VARCHAR) LIKE '%nan%' THEN NULL ELSE close END) AS c,
    (CASE WHEN lower(amount::VARCHAR) LIKE '%nan%' THEN NULL ELSE amount END) AS amt
  FROM index_bars)
SELECT d AS date, code || CASE WHEN starts_with(code, '399') THEN '.SZ' ELSE '.SH' END AS symbol,
  round_even(o * 1e4, 0) / 1e4 AS open, round_even(h * 1e4, 0) / 1e4 AS high,
  round_even(l * 1e4, 0) / 1e4 AS low, round_even(c * 1e4, 0) / 1e4 AS close, volume, amount
FROM ib
WHERE d = (SELECT day FROM run) AND d IN (SELECT date FROM trade_calendar WHERE is_open)
  AND code IN (SELECT code FROM cfg)
  AND NOT (o IS NULL OR h IS NULL OR l IS NULL OR c IS NULL OR o <= 0 OR h <= 0 OR l <= 0 OR c <= 0
    OR coalesce(h < l, false) OR coalesce(volume < 0, false) OR coalesce(amt < 0, false)
    OR NOT coalesce(regexp_full_match(split_part(symbol, '.', 1), '[0-9]{6}'), false)
    OR coalesce(o < l, false) OR coalesce(o > h, false) OR coalesce(c < l, false) OR coalesce(c > h, false))
QUALIFY row_number() OVER (PARTITION BY d, code ORDER BY ingest_seq DESC) = 1
