-- Per store, Monday-start week and category: revenue and its share of the week (half-even, 1 decimal).
WITH c AS (
  SELECT store_id, CAST(date - (isodow(date) - 1) * INTERVAL 1 DAY AS DATE) AS week_start, category, sum(revenue) AS revenue
  FROM clean WHERE category IS NOT NULL GROUP BY 1, 2, 3
), t AS (SELECT store_id, week_start, sum(revenue) AS total FROM c GROUP BY 1, 2)
SELECT store_id, week_start, category, CAST(revenue AS DECIMAL(38,4)) AS revenue,
       CASE WHEN total > 0 THEN round_even(CAST(revenue AS DOUBLE) / CAST(total AS DOUBLE) * 100 * 10, 0) / 10 ELSE 0.0 END AS share_pct
FROM c JOIN t USING (store_id, week_start)
