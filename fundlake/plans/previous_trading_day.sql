-- For every calendar day the latest open day in [date - 10, date - 1].
SELECT c.date, (SELECT max(c2.date) FROM trade_calendar c2
                WHERE c2.is_open AND c2.date BETWEEN c.date - 10 AND c.date - 1) AS prev_date
FROM trade_calendar c
