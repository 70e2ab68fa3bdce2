-- Three best and three worst items per store by revenue (ties by name), both best first.
WITH p AS (
  SELECT store_id, item_name, sum(revenue) AS total_revenue, CAST(sum(quantity) AS BIGINT) AS total_quantity
  FROM clean WHERE item_name IS NOT NULL GROUP BY 1, 2
), o AS (
  SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY total_revenue DESC, item_name) AS pos,
         count(*) OVER (PARTITION BY store_id) AS n FROM p
)
SELECT store_id, 'best' AS section, pos AS rank_in_section, item_name, CAST(total_revenue AS DECIMAL(38,4)) AS total_revenue, total_quantity
FROM o WHERE pos <= 3
UNION ALL
SELECT store_id, 'worst', pos - greatest(1, n - 2) + 1, item_name, CAST(total_revenue AS DECIMAL(38,4)), total_quantity
FROM o WHERE pos >= greatest(1, n - 2)
