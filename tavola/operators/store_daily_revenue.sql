-- Gap-free daily series per store from its first to its last sales date.
WITH d AS (SELECT store_id, date, sum(revenue) AS revenue, sum(quantity) AS quantity, count(*) AS lines FROM clean GROUP BY 1, 2),
span AS (SELECT store_id, min(date) AS a, max(date) AS b FROM d GROUP BY 1),
cal AS (SELECT store_id, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS date FROM span)
SELECT cal.store_id, cal.date, CAST(isodow(cal.date) - 1 AS INTEGER) AS dow,
       CAST(coalesce(d.revenue, 0) AS DECIMAL(38,4)) AS revenue, CAST(coalesce(d.quantity, 0) AS BIGINT) AS quantity,
       CAST(coalesce(d.lines, 0) AS BIGINT) AS lines
FROM cal LEFT JOIN d USING (store_id, date)
