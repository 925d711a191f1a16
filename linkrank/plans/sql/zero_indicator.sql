WITH node_set AS (SELECT DISTINCT graph_id, node_id AS id FROM nodes),
x AS (
  SELECT graph_id, id, CASE WHEN max(value) = 0 THEN 0.0 ELSE max(value) END AS value
  FROM vectors WHERE role = 'x' AND value IS NOT NULL GROUP BY graph_id, id
)
SELECT n.graph_id, n.id, 1.0::DOUBLE AS value FROM node_set n
WHERE n.graph_id IN (SELECT graph_id FROM x)
  AND NOT EXISTS (SELECT 1 FROM x WHERE x.graph_id = n.graph_id AND x.id = n.id AND x.value <> 0)
