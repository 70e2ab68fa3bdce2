-- Pairs of menu dishes that share a receipt.
WITH menu AS (
  SELECT lower(regexp_replace(regexp_replace(nfc_normalize(item_name), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS k,
         min(dish_id) AS dish FROM menu_dishes GROUP BY 1
), ordered AS (
  SELECT DISTINCT r.receipt_id, m.dish
  FROM clean c JOIN receipt_lines r USING (line_id)
  JOIN menu m ON m.k = lower(regexp_replace(regexp_replace(nfc_normalize(c.item_name), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))
  WHERE c.quantity > 0 AND r.receipt_id IS NOT NULL
), single AS (SELECT dish, count(*) AS n FROM ordered GROUP BY 1)
SELECT a.dish AS dish_a, b.dish AS dish_b, count(*) AS together, any_value(x.n) AS receipts_a, any_value(y.n) AS receipts_b,
       count(*) * (SELECT count(DISTINCT receipt_id) FROM ordered) / CAST(any_value(x.n) * any_value(y.n) AS DOUBLE) AS lift
FROM ordered a JOIN ordered b ON a.receipt_id = b.receipt_id AND a.dish < b.dish
JOIN single x ON x.dish = a.dish JOIN single y ON y.dish = b.dish
GROUP BY 1, 2
