-- Every raw date text of the three feeds with the trade date it denotes.
WITH raw AS (SELECT date FROM quote_bars UNION SELECT date FROM nav_quotes UNION SELECT date FROM index_bars)
SELECT date AS raw_date,
  CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN try_strptime(date, '%Y%m%d')::DATE
       ELSE try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE END AS trade_date
FROM raw WHERE date IS NOT NULL
