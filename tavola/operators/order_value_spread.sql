WITH orders AS (
    SELECT c.store_id, r.receipt_id, sum(c.revenue) AS value
    FROM clean c JOIN receipt_lines r USING (line_id)
    WHERE r.receipt_id IS NOT NULL
    GROUP BY ALL),
levels AS (
    SELECT 'store' AS level, store_id, value FROM orders
    UNION ALL
    SELECT 'chain', NULL, value FROM orders)
SELECT level, store_id, count(*) AS orders,
       list_sort(list(value))[CAST(ceil(count(*) * 0.25) AS BIGINT)] AS lower_quartile,
       list_sort(list(value))[CAST(ceil(count(*) * 0.5) AS BIGINT)] AS median,
       list_sort(list(value))[CAST(ceil(count(*) * 0.75) AS BIGINT)] AS upper_quartile
FROM levels GROUP BY ALL
