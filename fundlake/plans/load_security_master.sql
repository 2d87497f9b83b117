-- Typed master rows.
WITH c AS (SELECT CASE WHEN contains(code, '.') THEN substr(code, instr(code, '.') + 1) ELSE code END AS c, * FROM fund_master)
SELECT trim(c) || CASE WHEN regexp_matches(trim(c), '^(15|16|0|3)') THEN '.SZ' ELSE '.SH' END AS symbol,
  coalesce(name, '') AS name,
  CASE WHEN regexp_full_match(list_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(list_date, '%Y-%m-%d')::DATE END AS list_date,
  CASE WHEN regexp_full_match(delist_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(delist_date, '%Y-%m-%d')::DATE END AS delist_date
FROM c
