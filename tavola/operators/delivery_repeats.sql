-- Per store: deliveries, lines, exact repeats, resent lines and lines whose deliveries differ.
WITH per_line AS (
  SELECT store_id, line_id, count(*) AS rows, count(DISTINCT arrived_at) AS arrivals,
         count(DISTINCT (coalesce(date, '<null>'), coalesce(till, '<null>'), coalesce(item_name, '<null>'),
                         coalesce(category, '<null>'), coalesce(quantity, '<null>'), coalesce(unit_price, '<null>'))) AS versions
  FROM till_feed GROUP BY 1, 2
)
SELECT store_id, CAST(sum(rows) AS BIGINT) AS deliveries, count(*) AS lines,
       CAST(sum(rows) - sum(arrivals) AS BIGINT) AS exact_repeats,
       count(*) FILTER (WHERE arrivals >= 2) AS resent_lines, count(*) FILTER (WHERE versions > 1) AS corrected_lines
FROM per_line GROUP BY 1
