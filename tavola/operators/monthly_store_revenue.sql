-- Per store and calendar month: sums, lines, days, change against the previous calendar month.
WITH m AS (
  SELECT store_id, CAST(date_trunc('month', date) AS DATE) AS month, sum(revenue) AS revenue,
         CAST(sum(quantity) AS BIGINT) AS quantity, count(*) AS lines, count(DISTINCT date) AS days
  FROM clean GROUP BY 1, 2
)
SELECT a.store_id, a.month, CAST(a.revenue AS DECIMAL(38,4)) AS revenue, a.quantity, a.lines, a.days,
       CASE WHEN b.revenue > 0 THEN CAST(a.revenue - b.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) * 100 END AS mom_change_pct
FROM m a LEFT JOIN m b ON a.store_id = b.store_id AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
