-- Every raw symbol text of the bar and NAV feeds with its standard forms.
WITH raw AS (SELECT symbol FROM quote_bars UNION SELECT symbol FROM nav_quotes),
t AS (SELECT symbol AS raw_symbol, trim(symbol) AS t FROM raw WHERE symbol IS NOT NULL),
c AS (SELECT *,
  CASE WHEN contains(t, '.') THEN
         CASE WHEN regexp_full_match(split_part(t, '.', 1), '[A-Za-z]+') THEN substr(t, instr(t, '.') + 1)
              ELSE split_part(t, '.', 1) END
       ELSE t END AS code FROM t)
SELECT raw_symbol,
  CASE WHEN contains(t, '.') THEN t WHEN regexp_matches(t, '^(15|16|0|3)') THEN t || '.SZ' ELSE t || '.SH' END AS symbol,
  code,
  CASE WHEN left(code, 1) IN ('5', '6') THEN 'sh' ELSE 'sz' END || code AS vendor_code,
  coalesce(regexp_full_match(split_part(raw_symbol, '.', 1), '[0-9]{6}'), false) AS valid
FROM c
