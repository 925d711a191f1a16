WITH x AS (
  SELECT graph_id, id, CASE WHEN max(value) = 0 THEN 0.0 ELSE max(value) END AS value
  FROM vectors WHERE role = 'x' AND value IS NOT NULL GROUP BY graph_id, id
),
y AS (
  SELECT graph_id, id, CASE WHEN max(value) = 0 THEN 0.0 ELSE max(value) END AS value
  FROM vectors WHERE role = 'y' AND value IS NOT NULL GROUP BY graph_id, id
)
SELECT coalesce(y.graph_id, x.graph_id) AS graph_id, coalesce(y.id, x.id) AS id, coalesce(x.value, 0) + coalesce(y.value, 0) AS value FROM x FULL OUTER JOIN y ON x.graph_id = y.graph_id AND x.id = y.id
