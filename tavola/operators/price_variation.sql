-- Prices charged per store and menu dish against the list price.
WITH l AS (
  SELECT c.store_id, m.dish_id, c.unit_price, c.date, m.list_price
  FROM clean c JOIN menu_dishes m ON c.item_name = m.item_name WHERE c.unit_price > 0
)
SELECT store_id, dish_id, count(DISTINCT unit_price) AS distinct_prices, min(unit_price) AS min_price,
       max(unit_price) AS max_price, any_value(list_price) AS list_price,
       count(*) FILTER (WHERE list_price IS NOT NULL AND unit_price <> list_price) AS off_list_lines,
       arg_max(unit_price, (date, unit_price)) AS last_price
FROM l GROUP BY 1, 2
