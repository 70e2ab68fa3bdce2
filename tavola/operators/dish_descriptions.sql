-- The description each post kind uses per dish and language, with the defaults.
WITH k AS (
  SELECT * FROM (VALUES ('en'), ('sr')) l(lang),
                (VALUES ('daily_special', 'A favourite from our kitchen.'), ('top_seller', ''),
                        ('weekend_promo', 'A guest favourite.')) t(content_type, fallback)
)
SELECT m.dish_id, k.lang, k.content_type, coalesce(n.description, k.fallback) AS description,
       n.description IS NOT NULL AS found
FROM menu_dishes m CROSS JOIN k LEFT JOIN dish_notes n ON n.item_name = m.item_name AND n.lang = k.lang
