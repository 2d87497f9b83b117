-- Distinct months of the turnover history with half-open ranges.
SELECT DISTINCT strftime(d, '%Y-%m') AS month, date_trunc('month', d)::DATE AS month_start,
  (date_trunc('month', d) + INTERVAL 1 MONTH)::DATE AS next_month_start
FROM (SELECT try_strptime(substr(datetime, 1, 10), '%Y-%m-%d')::DATE AS d FROM turnover_bars) WHERE d IS NOT NULL
