-- For every calendar day the latest open day in [date - 9, date], else the date.
SELECT c.date, coalesce((SELECT max(c2.date) FROM trade_calendar c2
                WHERE c2.is_open AND c2.date BETWEEN c.date - 9 AND c.date), c.date) AS trade_date
FROM trade_calendar c
