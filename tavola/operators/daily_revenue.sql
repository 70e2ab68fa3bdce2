-- Revenue per store and day of the trailing week ending 2026-02-22, with an MM-dd label.
SELECT store_id, date, strftime(date, '%m-%d') AS label, CAST(sum(revenue) AS DECIMAL(38,4)) AS revenue
FROM clean WHERE date BETWEEN DATE '2026-02-16' AND DATE '2026-02-22' GROUP BY 1, 2
