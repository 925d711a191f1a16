WITH x AS (
  SELECT graph_id, id, CASE WHEN max(value) = 0 THEN 0.0 ELSE max(value) END AS value
  FROM vectors WHERE role = 'x' AND value IS NOT NULL GROUP BY graph_id, id
)
SELECT graph_id, id, abs(value) AS value FROM x
