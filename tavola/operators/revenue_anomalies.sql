-- Store days far from the median of the same weekday over the previous eight weeks.
WITH d AS (SELECT store_id, date, sum(revenue) AS revenue FROM clean GROUP BY 1, 2),
span AS (SELECT store_id, min(date) AS a, max(date) AS b FROM d GROUP BY 1),
cal AS (SELECT store_id, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS date FROM span),
s AS (SELECT cal.store_id, cal.date, CAST(coalesce(d.revenue, 0) AS DOUBLE) AS revenue FROM cal LEFT JOIN d USING (store_id, date)),
h AS (
  SELECT a.store_id, a.date, a.revenue, list_sort(list(b.revenue)) AS hist, count(b.revenue) AS n
  FROM s a JOIN s b ON a.store_id = b.store_id AND b.date < a.date AND b.date >= a.date - INTERVAL 56 DAY
       AND (a.date - b.date) % 7 = 0
  GROUP BY 1, 2, 3
), m AS (SELECT *, (hist[4] + hist[5]) / 2.0 AS median FROM h WHERE n = 8),
mm AS (SELECT *, list_sort(list_transform(hist, lambda x: abs(x - median))) AS dev FROM m),
r AS (SELECT store_id, date, revenue, median, (dev[4] + dev[5]) / 2.0 AS mad FROM mm)
SELECT store_id, date, revenue, median, mad, CASE WHEN revenue > median THEN 'high' ELSE 'low' END AS direction
FROM r WHERE abs(revenue - median) > 3 * greatest(mad, 0.05 * median, 1)
