-- The single exported dimension file and its row count.
WITH m AS (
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
)
SELECT 'etf_metadata' AS table_name, count(*) AS record_count, 1::BIGINT AS file_count FROM m
