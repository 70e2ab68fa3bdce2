-- Current and previous trailing-week revenue per store and named item (week end 2026-02-22).
WITH w AS (
  SELECT store_id, item_name,
         coalesce(sum(revenue) FILTER (WHERE date BETWEEN DATE '2026-02-16' AND DATE '2026-02-22'), 0) AS cur,
         coalesce(sum(revenue) FILTER (WHERE date BETWEEN DATE '2026-02-09' AND DATE '2026-02-15'), 0) AS prev
  FROM clean WHERE item_name IS NOT NULL AND date BETWEEN DATE '2026-02-09' AND DATE '2026-02-22' GROUP BY 1, 2
)
SELECT store_id, item_name, CAST(cur AS DECIMAL(38,4)) AS current_revenue, CAST(prev AS DECIMAL(38,4)) AS previous_revenue,
       CASE WHEN prev > 0 THEN CAST(cur - prev AS DOUBLE) / CAST(prev AS DOUBLE) * 100 ELSE 0.0 END AS change_pct
FROM w
