WITH contents AS (
  SELECT source_file, count(*) AS n, string_agg(line_number::VARCHAR || chr(1) || line, chr(2) ORDER BY line_number) AS body
  FROM trip_lines GROUP BY 1
),
groups AS (
  SELECT n, body, min(source_file) AS first_copy, count(*) AS copies FROM contents GROUP BY 1, 2 HAVING count(*) > 1
)
SELECT c.source_file, g.first_copy, g.copies FROM contents c JOIN groups g USING (n, body)
