WITH node_set AS (SELECT DISTINCT graph_id, node_id AS id FROM nodes)
SELECT graph_id, id, 1.0::DOUBLE AS value FROM node_set
