WITH y AS (
  SELECT graph_id, id, CASE WHEN max(value) = 0 THEN 0.0 ELSE max(value) END AS value
  FROM vectors WHERE role = 'y' AND value IS NOT NULL GROUP BY graph_id, id
)
SELECT graph_id, id, 0.5 * value AS value FROM y
