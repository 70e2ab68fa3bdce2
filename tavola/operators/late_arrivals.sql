-- How many days after the sales date each store's clean lines arrived, per sales month.
WITH latest AS (
  SELECT * FROM till_feed QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY arrived_at DESC) = 1
), parsed AS (
  SELECT store_id, arrived_at,
    CASE WHEN regexp_full_match(trim(date), '\d{4}-\d{2}-\d{2}([ T]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?')
         THEN CAST(try_strptime(substr(trim(date), 1, 10), '%Y-%m-%d') AS DATE) END AS d
  FROM latest
), l AS (
  SELECT store_id, CAST(date_trunc('month', d) AS DATE) AS month,
         CAST(CAST(timezone('UTC', arrived_at) AS DATE) - d AS INTEGER) AS lag
  FROM parsed WHERE d IS NOT NULL
)
SELECT store_id, month, count(*) AS lines, count(*) FILTER (WHERE lag <= 1) AS on_time,
       count(*) FILTER (WHERE lag BETWEEN 2 AND 7) AS late_2_7, count(*) FILTER (WHERE lag BETWEEN 8 AND 30) AS late_8_30,
       count(*) FILTER (WHERE lag > 30) AS late_over_30, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM l GROUP BY 1, 2
