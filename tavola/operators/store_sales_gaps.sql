-- Runs of three or more open days without a clean line, per feed store.
WITH open_days AS (
  SELECT store_id, CAST(unnest(generate_series(greatest(opened_on, DATE '2024-03-04'),
                                               least(coalesce(closed_on, DATE '2026-03-01'), DATE '2026-03-01'),
                                               INTERVAL 1 DAY)) AS DATE) AS date
  FROM stores WHERE channel = 'feed' AND greatest(opened_on, DATE '2024-03-04') <= least(coalesce(closed_on, DATE '2026-03-01'), DATE '2026-03-01')
), quiet AS (
  SELECT o.store_id, o.date FROM open_days o WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.store_id = o.store_id AND c.date = o.date)
), runs AS (
  SELECT store_id, date, date - CAST(row_number() OVER (PARTITION BY store_id ORDER BY date) AS INTEGER) AS grp FROM quiet
)
SELECT store_id, min(date) AS gap_start, max(date) AS gap_end, CAST(count(*) AS INTEGER) AS days
FROM runs GROUP BY store_id, grp HAVING count(*) >= 3
