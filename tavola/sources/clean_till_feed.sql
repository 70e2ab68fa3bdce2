-- Clean sales lines from the raw till feed: latest delivery per line, parsed date,
-- coerced quantity and price, exact revenue; lines with an unusable date are dropped.
SELECT line_id, store_id, date, till, item_name, category, quantity, unit_price,
       CAST(CAST(quantity AS DECIMAL(20,0)) * unit_price AS DECIMAL(38,4)) AS revenue
FROM (
  SELECT line_id, store_id, till, item_name, category,
    CASE WHEN regexp_full_match(trim(date), '\d{4}-\d{2}-\d{2}([ T]([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?')
         THEN CAST(try_strptime(substr(trim(date), 1, 10), '%Y-%m-%d') AS DATE) END AS date,
    CASE WHEN regexp_full_match(trim(quantity), '[+-]?\d+(\.\d+)?')
         THEN coalesce(TRY_CAST(regexp_extract(trim(quantity), '^[+-]?\d+') AS BIGINT), 0)
         ELSE 0 END AS quantity,
    CASE WHEN regexp_full_match(trim(unit_price), '[+-]?\d+(\.\d+)?')
         THEN coalesce(TRY_CAST(round(TRY_CAST(trim(unit_price) AS DECIMAL(38,12)), 4) AS DECIMAL(18,4)),
                       CAST(0 AS DECIMAL(18,4)))
         ELSE CAST(0 AS DECIMAL(18,4)) END AS unit_price
  FROM (
    SELECT * FROM till_feed
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY arrived_at DESC) = 1
  )
)
WHERE date IS NOT NULL
