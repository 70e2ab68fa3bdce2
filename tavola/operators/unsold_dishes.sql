-- Dishes on offer that a store with sales in 2026-02-02..2026-03-01 did not sell there.
WITH active AS (SELECT DISTINCT store_id FROM clean WHERE date BETWEEN DATE '2026-02-02' AND DATE '2026-03-01'),
offer AS (SELECT dish_id, item_name FROM menu_dishes
          WHERE introduced_on <= DATE '2026-03-01' AND (retired_on IS NULL OR retired_on >= DATE '2026-02-02')),
sold AS (SELECT DISTINCT store_id, item_name FROM clean WHERE date BETWEEN DATE '2026-02-02' AND DATE '2026-03-01'),
last AS (SELECT store_id, item_name, max(date) AS last_sold FROM clean WHERE item_name IS NOT NULL GROUP BY 1, 2)
SELECT a.store_id, o.dish_id, o.item_name, l.last_sold
FROM active a CROSS JOIN offer o
LEFT JOIN last l ON l.store_id = a.store_id AND l.item_name = o.item_name
WHERE NOT EXISTS (SELECT 1 FROM sold s WHERE s.store_id = a.store_id AND s.item_name = o.item_name)
