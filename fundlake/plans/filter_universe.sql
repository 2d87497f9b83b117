-- Universe funds of the security master: 51 codes in Shanghai, 15 and 16 in Shenzhen.
SELECT DISTINCT substr(code, instr(code, '.') + 1) AS code,
  substr(code, instr(code, '.') + 1) || CASE WHEN starts_with(substr(code, instr(code, '.') + 1), '51') THEN '.SH' ELSE '.SZ' END AS symbol
FROM fund_master
WHERE contains(code, '.') AND (
  (split_part(code, '.', 1) = 'sh' AND starts_with(substr(code, instr(code, '.') + 1), '51')) OR
  (split_part(code, '.', 1) = 'sz' AND (starts_with(substr(code, instr(code, '.') + 1), '15') OR starts_with(substr(code, instr(code, '.') + 1), '16'))))
