-- Each store's weekend lines, or all its lines when it has no weekend line.
SELECT line_id, store_id, date, item_name, quantity, revenue FROM clean c
WHERE isodow(date) >= 6
   OR NOT EXISTS (SELECT 1 FROM clean w WHERE w.store_id = c.store_id AND isodow(w.date) >= 6)
