-- Calendar-year request ranges from 2016-01-01 to 2024-12-31 for each universe fund.
WITH u AS (
  SELECT DISTINCT substr(code, instr(code, '.') + 1) AS code FROM fund_master
  WHERE contains(code, '.') AND (
    (split_part(code, '.', 1) = 'sh' AND starts_with(substr(code, instr(code, '.') + 1), '51')) OR
    (split_part(code, '.', 1) = 'sz' AND (starts_with(substr(code, instr(code, '.') + 1), '15') OR starts_with(substr(code, instr(code, '.') + 1), '16')))))
SELECT code, greatest(DATE '2016-01-01', make_date(y::BIGINT, 1, 1)) AS chunk_start,
  least(DATE '2024-12-31', make_date(y::BIGINT, 12, 31)) AS chunk_end
FROM u, range(2016, 2025) t(y)
