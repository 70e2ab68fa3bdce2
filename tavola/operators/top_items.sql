-- Ten best items by revenue per store, 2026-02-02 to 2026-03-01, ties by name.
WITH i AS (
  SELECT store_id, item_name, sum(revenue) AS revenue, CAST(sum(quantity) AS BIGINT) AS quantity FROM clean
  WHERE item_name IS NOT NULL AND date BETWEEN DATE '2026-02-02' AND DATE '2026-03-01' GROUP BY 1, 2
), r AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY revenue DESC, item_name) AS rank FROM i)
SELECT store_id, rank, item_name, CAST(revenue AS DECIMAL(38,4)) AS revenue, quantity FROM r WHERE rank <= 10
