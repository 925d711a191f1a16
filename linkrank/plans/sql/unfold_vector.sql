WITH node_set AS (SELECT DISTINCT graph_id, node_id AS id FROM nodes),
b AS (SELECT DISTINCT ON (graph_id, block) * FROM vector_blocks),
u AS (SELECT graph_id, block * block_size + (i - 1) AS id, values[i] AS value FROM b, range(1, len(values) + 1) t(i))
SELECT u.graph_id, u.id, u.value FROM u JOIN node_set n ON n.graph_id = u.graph_id AND n.id = u.id
