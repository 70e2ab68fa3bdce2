-- Per store and till: sums, lines and share of the store's revenue (null when not positive).
WITH t AS (
  SELECT store_id, till, sum(revenue) AS revenue, CAST(sum(quantity) AS BIGINT) AS quantity, count(*) AS lines
  FROM clean GROUP BY 1, 2
)
SELECT store_id, till, CAST(revenue AS DECIMAL(38,4)) AS revenue, quantity, lines,
       CASE WHEN sum(revenue) OVER (PARTITION BY store_id) > 0
            THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY store_id) AS DOUBLE) * 100 END AS share_pct
FROM t
