-- Current-week revenue per store and named item, numbered ascending (week end 2026-02-22).
WITH i AS (
  SELECT store_id, item_name, sum(revenue) AS revenue FROM clean
  WHERE item_name IS NOT NULL AND date BETWEEN DATE '2026-02-16' AND DATE '2026-02-22' GROUP BY 1, 2
)
SELECT store_id, item_name, CAST(revenue AS DECIMAL(38,4)) AS revenue,
       row_number() OVER (PARTITION BY store_id ORDER BY revenue, item_name) AS pos
FROM i
