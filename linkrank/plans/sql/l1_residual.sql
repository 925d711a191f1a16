WITH x AS (
  SELECT graph_id, id, CASE WHEN max(value) = 0 THEN 0.0 ELSE max(value) END AS value
  FROM vectors WHERE role = 'x' AND value IS NOT NULL GROUP BY graph_id, id
),
y AS (
  SELECT graph_id, id, CASE WHEN max(value) = 0 THEN 0.0 ELSE max(value) END AS value
  FROM vectors WHERE role = 'y' AND value IS NOT NULL GROUP BY graph_id, id
),
g AS (SELECT DISTINCT graph_id FROM vectors WHERE role IN ('x', 'y')),
d AS (SELECT coalesce(x.graph_id, y.graph_id) AS graph_id, sum(abs(coalesce(x.value, 0) - coalesce(y.value, 0))) AS r FROM x FULL OUTER JOIN y ON x.graph_id = y.graph_id AND x.id = y.id GROUP BY 1)
SELECT g.graph_id, coalesce(d.r, 0) AS residual FROM g LEFT JOIN d ON d.graph_id = g.graph_id
