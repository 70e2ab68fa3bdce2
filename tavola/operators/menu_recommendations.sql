-- Ordered promote / discount / remove advice per store over all clean lines.
WITH perf AS (
  SELECT store_id, item_name, sum(revenue) AS rev, sum(quantity) AS qty FROM clean WHERE item_name IS NOT NULL GROUP BY 1, 2
), o AS (
  SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY rev DESC, item_name) AS pos,
         count(*) OVER (PARTITION BY store_id) AS n,
         median(CAST(qty AS DOUBLE)) OVER (PARTITION BY store_id) AS med
  FROM perf
), k AS (SELECT *, greatest(1, n // 3) AS k FROM o),
named AS (SELECT store_id, item_name, isodow(date) - 1 AS dow, quantity FROM clean WHERE item_name IS NOT NULL),
cells AS (SELECT store_id, item_name, dow, sum(quantity) AS q FROM named GROUP BY 1, 2, 3),
seen AS (SELECT store_id, count(DISTINCT dow) FILTER (WHERE dow >= 5) AS e, count(DISTINCT dow) FILTER (WHERE dow < 5) AS w
         FROM named GROUP BY 1),
lift AS (
  SELECT i.store_id, i.item_name,
         (CAST(coalesce(sum(c.q) FILTER (WHERE c.dow >= 5), 0) AS DOUBLE) / s.e) AS we,
         (CAST(coalesce(sum(c.q) FILTER (WHERE c.dow < 5), 0) AS DOUBLE) / s.w) AS wd
  FROM (SELECT DISTINCT store_id, item_name FROM named) i JOIN seen s USING (store_id)
  LEFT JOIN cells c USING (store_id, item_name) WHERE s.e > 0 AND s.w > 0 GROUP BY i.store_id, i.item_name, s.e, s.w
), lifted AS (SELECT store_id, item_name, we / CASE WHEN wd = 0 THEN 1.0 ELSE wd END AS lift FROM lift),
rows AS (
  SELECT store_id, 1 AS rule, pos AS ord, 'promote' AS action, item_name,
         printf('Top revenue: €%.2f, %d sold', CAST(rev AS DOUBLE), CAST(qty AS BIGINT)) AS reason
  FROM k WHERE pos <= k
  UNION ALL
  SELECT store_id, 2, pos, CASE WHEN qty < 0.5 * med THEN 'remove' ELSE 'discount' END, item_name,
         CASE WHEN qty < 0.5 * med THEN printf('Low volume (%d) and low revenue (€%.2f)', CAST(qty AS BIGINT), CAST(rev AS DOUBLE))
              ELSE printf('Below average revenue (€%.2f), decent volume (%d)', CAST(rev AS DOUBLE), CAST(qty AS BIGINT)) END
  FROM k WHERE pos > n - k
  UNION ALL
  SELECT store_id, 3, row_number() OVER (PARTITION BY store_id ORDER BY item_name), 'promote', item_name,
         printf('Sells %.1fx more on weekends — great for weekend specials', lift)
  FROM lifted WHERE lift > 2.0
)
SELECT store_id, row_number() OVER (PARTITION BY store_id ORDER BY rule, ord) AS seq, action, item_name, reason FROM rows
