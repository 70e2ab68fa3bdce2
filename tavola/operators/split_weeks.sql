-- Clean lines of the two trailing weeks ending 2026-02-22, tagged current or previous.
SELECT line_id, store_id, date,
       CASE WHEN date >= DATE '2026-02-16' THEN 'current' ELSE 'previous' END AS period
FROM clean WHERE date BETWEEN DATE '2026-02-09' AND DATE '2026-02-22'
