-- Chain-wide per category and weekday: sums and the weekday's share of the category's units.
WITH c AS (
  SELECT category, CAST(isodow(date) - 1 AS INTEGER) AS dow, CAST(sum(quantity) AS BIGINT) AS quantity, sum(revenue) AS revenue
  FROM clean WHERE category IS NOT NULL GROUP BY 1, 2
)
SELECT category, dow, quantity, CAST(revenue AS DECIMAL(38,4)) AS revenue,
       CASE WHEN sum(quantity) OVER (PARTITION BY category) <> 0
            THEN CAST(quantity AS DOUBLE) / CAST(sum(quantity) OVER (PARTITION BY category) AS DOUBLE) END AS qty_share
FROM c
