-- Chain-wide per named item and Monday-start week: sums, stores, change against the week before.
WITH w AS (
  SELECT item_name, CAST(date - (isodow(date) - 1) * INTERVAL 1 DAY AS DATE) AS week_start, sum(revenue) AS revenue,
         CAST(sum(quantity) AS BIGINT) AS quantity, count(DISTINCT store_id) AS stores
  FROM clean WHERE item_name IS NOT NULL GROUP BY 1, 2
)
SELECT a.item_name, a.week_start, CAST(a.revenue AS DECIMAL(38,4)) AS revenue, a.quantity, CAST(a.stores AS BIGINT) AS stores,
       CAST(b.revenue AS DECIMAL(38,4)) AS prev_revenue,
       CASE WHEN b.revenue > 0 THEN CAST(a.revenue - b.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) * 100 END AS change_pct
FROM w a LEFT JOIN w b ON a.item_name = b.item_name AND b.week_start = CAST(a.week_start - INTERVAL 7 DAY AS DATE)
