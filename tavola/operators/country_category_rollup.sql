-- 2025 revenue by country and category, country subtotals and a chain total.
WITH l AS (SELECT c.*, s.country FROM clean c LEFT JOIN stores s USING (store_id) WHERE year(date) = 2025)
SELECT 'category' AS level, country, category, CAST(sum(revenue) AS DECIMAL(38,4)) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS quantity, count(DISTINCT store_id) AS stores
FROM l WHERE category IS NOT NULL GROUP BY country, category
UNION ALL
SELECT 'country', country, NULL, CAST(sum(revenue) AS DECIMAL(38,4)), CAST(sum(quantity) AS BIGINT), count(DISTINCT store_id)
FROM l GROUP BY country
UNION ALL
SELECT 'total', NULL, NULL, CAST(sum(revenue) AS DECIMAL(38,4)), CAST(sum(quantity) AS BIGINT), count(DISTINCT store_id) FROM l
