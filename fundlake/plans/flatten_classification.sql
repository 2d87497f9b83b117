-- One classification per symbol; a later entry replaces an earlier one.
WITH e AS (
  SELECT position, etf_type, unnest(mapping) AS item, generate_subscripts(mapping, 1) AS item_pos
  FROM fund_taxonomy WHERE mapping IS NOT NULL)
SELECT item.code AS symbol, etf_type, coalesce(item.tracking_index, '') AS tracking_index
FROM e WHERE item IS NOT NULL AND item.code IS NOT NULL AND item.code <> ''
QUALIFY row_number() OVER (PARTITION BY item.code ORDER BY position DESC, item_pos DESC) = 1
