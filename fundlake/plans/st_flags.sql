-- Every raw special-treatment flag text with its boolean.
SELECT DISTINCT is_st AS raw_flag, coalesce(upper(trim(is_st, E' \t\n\r')) IN ('1', 'TRUE', 'Y', 'YES'), false) AS is_st_flag
FROM quote_bars
