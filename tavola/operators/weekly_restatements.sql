-- Monday 06:00 UTC revenue of each week against the final figure, per store (brute force per week).
WITH parsed AS (
  SELECT line_id, store_id, arrived_at,
    CASE WHEN regexp_full_match(trim(date), '\d{4}-\d{2}-\d{2}([ T]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?')
         THEN CAST(try_strptime(substr(trim(date), 1, 10), '%Y-%m-%d') AS DATE) END AS d,
    CASE WHEN regexp_full_match(trim(quantity), '[+-]?\d+(\.\d+)?')
         THEN coalesce(TRY_CAST(regexp_extract(trim(quantity), '^[+-]?\d+') AS BIGINT), 0) ELSE 0 END AS q,
    CASE WHEN regexp_full_match(trim(unit_price), '[+-]?\d+(\.\d+)?')
         THEN coalesce(TRY_CAST(round(TRY_CAST(trim(unit_price) AS DECIMAL(38,12)), 4) AS DECIMAL(18,4)), 0) ELSE 0 END AS p
  FROM till_feed
), weeks AS (
  SELECT CAST(w AS DATE) AS week_start,
         timezone('UTC', CAST(w AS TIMESTAMP) + INTERVAL 7 DAY + INTERVAL 6 HOUR) AS cutoff
  FROM generate_series(TIMESTAMP '2024-03-04', TIMESTAMP '2026-02-23', INTERVAL 7 DAY) t(w)
), prelim AS (
  SELECT w.week_start, x.* FROM weeks w JOIN parsed x ON x.arrived_at <= w.cutoff
  QUALIFY row_number() OVER (PARTITION BY w.week_start, x.line_id ORDER BY x.arrived_at DESC) = 1
), p AS (
  SELECT week_start, line_id, store_id, d, q, p, CAST(q AS DECIMAL(20,0)) * p AS rev FROM prelim
  WHERE d BETWEEN week_start AND week_start + 6
), f AS (
  SELECT w.week_start, x.line_id, x.store_id, x.d, x.q, x.p, CAST(x.q AS DECIMAL(20,0)) * x.p AS rev
  FROM (SELECT * FROM parsed QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY arrived_at DESC) = 1) x
  JOIN weeks w ON x.d BETWEEN w.week_start AND w.week_start + 6
), j AS (
  SELECT coalesce(f.week_start, p.week_start) AS week_start, coalesce(f.store_id, p.store_id) AS store_id,
         p.line_id AS pl, f.line_id AS fl, p.rev AS prev_rev, f.rev AS final_rev,
         (p.q <> f.q OR p.p <> f.p OR p.d <> f.d) AS changed
  FROM p FULL JOIN f ON p.line_id = f.line_id AND p.week_start = f.week_start
)
SELECT store_id, week_start, CAST(coalesce(sum(prev_rev), 0) AS DECIMAL(38,4)) AS preliminary_revenue,
       CAST(coalesce(sum(final_rev), 0) AS DECIMAL(38,4)) AS final_revenue,
       CAST(coalesce(sum(final_rev), 0) - coalesce(sum(prev_rev), 0) AS DECIMAL(38,4)) AS difference,
       count(*) FILTER (WHERE fl IS NOT NULL AND pl IS NULL) AS late_lines,
       count(*) FILTER (WHERE fl IS NOT NULL AND pl IS NOT NULL AND changed) AS corrected_lines
FROM j GROUP BY 1, 2
