-- Sold names that are not exact menu names, mapped to the dish with the same normal form.
WITH n AS (
  SELECT item_name, count(*) AS lines, count(DISTINCT store_id) AS stores, sum(revenue) AS revenue
  FROM clean WHERE item_name IS NOT NULL GROUP BY 1
), off AS (SELECT * FROM n WHERE item_name NOT IN (SELECT item_name FROM menu_dishes WHERE item_name IS NOT NULL)),
canon AS (
  SELECT lower(regexp_replace(regexp_replace(nfc_normalize(item_name), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS k,
         arg_min(dish_id, dish_id) AS dish_id, arg_min(item_name, dish_id) AS item_name
  FROM menu_dishes GROUP BY 1
)
SELECT o.item_name, o.lines, o.stores, CAST(o.revenue AS DECIMAL(38,4)) AS revenue,
       c.dish_id AS canonical_dish_id, c.item_name AS canonical_name
FROM off o LEFT JOIN canon c ON c.k = lower(regexp_replace(regexp_replace(nfc_normalize(o.item_name), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))
