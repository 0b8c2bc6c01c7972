-- Per landing file: rows, late rows, re-deliveries and exact repeats.
WITH firsts AS (SELECT contact_id, min(landed_at) AS first_landing FROM bank_contacts GROUP BY 1),
per_file AS (
  SELECT b.source_file, min(b.landed_at) AS landed_at, count(*) AS rows,
         count(*) FILTER (WHERE epoch(b.landed_at) - epoch(b.contacted_at) > 259200) AS late_rows,
         count(*) FILTER (WHERE b.landed_at > f.first_landing) AS redelivered_rows
  FROM bank_contacts b JOIN firsts f USING (contact_id) GROUP BY 1
),
dist AS (SELECT source_file, count(*) AS n FROM (SELECT DISTINCT * FROM bank_contacts) GROUP BY 1)
SELECT p.source_file, p.landed_at, p.rows, p.late_rows, p.redelivered_rows, p.rows - d.n AS repeated_rows
FROM per_file p JOIN dist d USING (source_file)
