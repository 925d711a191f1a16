WITH x AS (
  SELECT graph_id, id, CASE WHEN max(value) = 0 THEN 0.0 ELSE max(value) END AS value
  FROM vectors WHERE role = 'x' AND value IS NOT NULL GROUP BY graph_id, id
),
g AS (SELECT DISTINCT graph_id FROM vectors)
SELECT g.graph_id, coalesce(sum(abs(x.value)), 0) AS norm1 FROM g LEFT JOIN x ON x.graph_id = g.graph_id GROUP BY g.graph_id
