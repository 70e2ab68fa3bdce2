-- Weekly figures per store for the week ending 2026-02-22, over a view `clean` of clean lines.
WITH tagged AS (
  SELECT *, CASE WHEN date BETWEEN DATE '2026-02-16' AND DATE '2026-02-22' THEN 'current'
                 WHEN date BETWEEN DATE '2026-02-09' AND DATE '2026-02-15' THEN 'previous' END AS period
  FROM clean
), items AS (
  SELECT store_id, item_name,
         coalesce(sum(revenue) FILTER (WHERE period = 'current'), 0) AS cur_rev,
         coalesce(sum(revenue) FILTER (WHERE period = 'previous'), 0) AS prev_rev,
         bool_or(period = 'current') AS in_cur
  FROM tagged WHERE period IS NOT NULL AND item_name IS NOT NULL GROUP BY 1, 2
), items2 AS (
  SELECT *, CASE WHEN prev_rev > 0 THEN CAST(cur_rev - prev_rev AS DOUBLE) / CAST(prev_rev AS DOUBLE) * 100
                 ELSE 0.0 END AS change_pct FROM items
), totals AS (
  SELECT store_id,
         coalesce(sum(revenue) FILTER (WHERE period = 'current'), 0) AS total_revenue,
         CAST(coalesce(sum(quantity) FILTER (WHERE period = 'current'), 0) AS BIGINT) AS total_qty,
         coalesce(sum(revenue) FILTER (WHERE period = 'previous'), 0) AS prev_total,
         count(DISTINCT date) FILTER (WHERE period = 'current') AS days,
         min(date) FILTER (WHERE period = 'current') AS start_date,
         max(date) FILTER (WHERE period = 'current') AS end_date
  FROM tagged GROUP BY 1
), picks AS (
  SELECT store_id,
         arg_min(item_name, (-cur_rev, item_name)) FILTER (WHERE in_cur) AS top_seller,
         arg_min(item_name, (cur_rev, item_name)) FILTER (WHERE in_cur) AS slow_mover,
         arg_min(item_name, (-change_pct, item_name)) AS rising_star,
         max(change_pct) AS rising_star_pct
  FROM items2 GROUP BY 1
)
SELECT t.store_id, CAST(t.total_revenue AS DECIMAL(38,4)) AS total_revenue, t.total_qty,
       CAST(t.total_revenue AS DOUBLE) / greatest(t.days, 1) AS avg_daily,
       CASE WHEN t.prev_total > 0 THEN CAST(t.total_revenue - t.prev_total AS DOUBLE) / CAST(t.prev_total AS DOUBLE) * 100 ELSE 0.0 END AS wow_change,
       coalesce(p.top_seller, 'N/A') AS top_seller, coalesce(p.slow_mover, 'N/A') AS slow_mover,
       coalesce(p.rising_star, 'N/A') AS rising_star, coalesce(p.rising_star_pct, 0.0) AS rising_star_pct,
       t.start_date, t.end_date
FROM totals t LEFT JOIN picks p USING (store_id)
