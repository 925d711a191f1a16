WITH node_set AS (SELECT DISTINCT graph_id, node_id AS id FROM nodes),
upd AS (SELECT DISTINCT ON (update_id) * FROM cell_updates),
checked AS (
  SELECT u.*, lower(trim(u.op)) AS op_norm,
    CASE
      WHEN lower(trim(u.op)) NOT IN ('upsert', 'delete') THEN 'bad_op'
      WHEN NOT EXISTS (SELECT 1 FROM node_set n WHERE n.graph_id = u.graph_id AND n.id = u.src)
        OR NOT EXISTS (SELECT 1 FROM node_set n WHERE n.graph_id = u.graph_id AND n.id = u.dst) THEN 'unknown_endpoint'
      WHEN lower(trim(u.op)) = 'upsert' AND (u.weight IS NULL OR NOT isfinite(u.weight)) THEN 'missing_weight'
    END AS reason
  FROM upd u)
SELECT update_id, graph_id, reason FROM checked WHERE reason IS NOT NULL
