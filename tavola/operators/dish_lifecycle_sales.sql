-- Sales of menu dishes dated before introduction or after retirement.
WITH l AS (
  SELECT c.store_id, m.dish_id, c.date, c.quantity,
         CASE WHEN c.date < m.introduced_on THEN 'before_intro'
              WHEN m.retired_on IS NOT NULL AND c.date > m.retired_on THEN 'after_retire' END AS kind
  FROM clean c JOIN menu_dishes m ON c.item_name = m.item_name
)
SELECT store_id, dish_id, kind, count(*) AS lines, min(date) AS first_date, max(date) AS last_date,
       CAST(sum(quantity) AS BIGINT) AS quantity
FROM l WHERE kind IS NOT NULL GROUP BY 1, 2, 3
