-- Units each history job still has to do after a stop.
WITH u AS (
  SELECT DISTINCT substr(code, instr(code, '.') + 1) AS unit FROM fund_master
  WHERE contains(code, '.') AND (
    (split_part(code, '.', 1) = 'sh' AND starts_with(substr(code, instr(code, '.') + 1), '51')) OR
    (split_part(code, '.', 1) = 'sz' AND (starts_with(substr(code, instr(code, '.') + 1), '15') OR starts_with(substr(code, instr(code, '.') + 1), '16'))))),
m AS (SELECT DISTINCT strftime(try_strptime(substr(datetime, 1, 10), '%Y-%m-%d')::DATE, '%Y-%m') AS unit
      FROM turnover_bars WHERE try_strptime(substr(datetime, 1, 10), '%Y-%m-%d') IS NOT NULL),
done AS (SELECT DISTINCT job, trim(unit, E' \t\r\n') AS unit FROM backfill_progress WHERE trim(unit, E' \t\r\n') <> ''),
cand AS (SELECT j.job, u.unit FROM u, (VALUES ('etf_daily'), ('adjust_factor'), ('etf_nav'), ('turnover_fetch')) j(job)
         UNION ALL SELECT 'turnover_patch', unit FROM m)
SELECT job, unit FROM cand WHERE NOT EXISTS (SELECT 1 FROM done WHERE done.job = cand.job AND done.unit = cand.unit)
