-- Refund lines, units and value per store and month.
SELECT store_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS refund_lines,
       CAST(-sum(quantity) AS BIGINT) AS refund_units, CAST(-sum(revenue) AS DECIMAL(38,4)) AS refund_value
FROM clean WHERE quantity < 0 GROUP BY 1, 2
