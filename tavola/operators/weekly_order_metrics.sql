SELECT c.store_id, CAST(date_trunc('week', c.date) AS DATE) + 6 AS week_end, sum(c.revenue) AS total_revenue,
       count(DISTINCT r.receipt_id) AS orders,
       coalesce(sum(c.revenue) FILTER (r.receipt_id IS NOT NULL), 0) AS order_revenue,
       CAST(sum(c.revenue) FILTER (r.receipt_id IS NOT NULL) AS DOUBLE) / nullif(count(DISTINCT r.receipt_id), 0) AS avg_order_value,
       count(*) FILTER (r.receipt_id IS NULL) AS lines_without_receipt
FROM clean c LEFT JOIN receipt_lines r USING (line_id)
GROUP BY 1, 2
