-- Stores ranked by current trailing-week revenue (week end 2026-02-22), chain-wide and per country.
WITH s AS (
  SELECT store_id,
         coalesce(sum(revenue) FILTER (WHERE date >= DATE '2026-02-16'), 0) AS cur,
         coalesce(sum(revenue) FILTER (WHERE date < DATE '2026-02-16'), 0) AS prev
  FROM clean WHERE date BETWEEN DATE '2026-02-09' AND DATE '2026-02-22' GROUP BY 1
)
SELECT s.store_id, st.country, CAST(cur AS DECIMAL(38,4)) AS current_revenue, CAST(prev AS DECIMAL(38,4)) AS previous_revenue,
       CASE WHEN prev > 0 THEN CAST(cur - prev AS DOUBLE) / CAST(prev AS DOUBLE) * 100 ELSE 0.0 END AS wow_change,
       rank() OVER (ORDER BY cur DESC) AS revenue_rank,
       rank() OVER (PARTITION BY st.country ORDER BY cur DESC) AS country_rank
FROM s LEFT JOIN stores st USING (store_id)
