WITH node_set AS (SELECT DISTINCT graph_id, node_id AS id FROM nodes)
SELECT graph_id, id, 1.0 / count(*) OVER (PARTITION BY graph_id) AS rank FROM node_set
