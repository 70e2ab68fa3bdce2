-- Current-week revenue per store and category with its share (week end 2026-02-22).
WITH c AS (
  SELECT store_id, category, sum(revenue) AS revenue FROM clean
  WHERE category IS NOT NULL AND date BETWEEN DATE '2026-02-16' AND DATE '2026-02-22' GROUP BY 1, 2
), t AS (SELECT store_id, sum(revenue) AS total FROM c GROUP BY 1)
SELECT store_id, category, CAST(revenue AS DECIMAL(38,4)) AS revenue,
       CASE WHEN total > 0 THEN round_even(CAST(revenue AS DOUBLE) / CAST(total AS DOUBLE) * 100 * 10, 0) / 10 ELSE 0.0 END AS share_pct
FROM c JOIN t USING (store_id)
