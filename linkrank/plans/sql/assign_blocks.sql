WITH classified AS (
  SELECT graph_id, file_path, line_no, value,
    CASE
      WHEN regexp_matches(value, '^[\x00-\x20]*//') THEN 'comment'
      WHEN regexp_matches(value, '^[\x00-\x20]*$') THEN 'blank'
      WHEN nf >= 3 AND ids_ok AND weight_ok THEN 'parsed'
      WHEN nf >= 3 AND ids_ok AND regexp_matches(c, '(?i)^[+-]?(nan|inf|infinity)$') THEN 'non_finite'
      ELSE 'malformed'
    END AS outcome,
    TRY_CAST(a AS BIGINT) AS src, TRY_CAST(b AS BIGINT) AS dst, TRY_CAST(c AS DOUBLE) AS weight
  FROM (
    SELECT *,
      coalesce(regexp_matches(a, '^-?[0-9]+$') AND TRY_CAST(a AS BIGINT) IS NOT NULL
           AND regexp_matches(b, '^-?[0-9]+$') AND TRY_CAST(b AS BIGINT) IS NOT NULL, false) AS ids_ok,
      coalesce(regexp_matches(c, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
           AND isfinite(TRY_CAST(c AS DOUBLE)), false) AS weight_ok
    FROM (
      SELECT graph_id, file_path, line_no, value, len(parts) AS nf,
        trim(parts[1], ' ' || chr(9)) AS a, trim(parts[2], ' ' || chr(9)) AS b, trim(parts[3], ' ' || chr(9)) AS c
      FROM (SELECT *, string_split(value, ',') AS parts FROM edge_lines)
    )
  )
),
node_set AS (SELECT DISTINCT graph_id, node_id AS id FROM nodes),
parsed AS (SELECT graph_id, file_path, line_no, src, dst, weight FROM classified WHERE outcome = 'parsed'),
deduped AS (
  SELECT graph_id, src, dst, weight FROM (
    SELECT *, row_number() OVER (PARTITION BY graph_id, src, dst ORDER BY file_path DESC, line_no DESC) AS rn
    FROM parsed) WHERE rn = 1
),
edges AS (
  SELECT d.* FROM deduped d
  WHERE EXISTS (SELECT 1 FROM node_set n WHERE n.graph_id = d.graph_id AND n.id = d.src)
    AND EXISTS (SELECT 1 FROM node_set n WHERE n.graph_id = d.graph_id AND n.id = d.dst)
)
SELECT e.graph_id, e.src, e.dst, e.weight,
  (e.src - ((e.src % g.block_size) + g.block_size) % g.block_size) // g.block_size AS block_row,
  (e.dst - ((e.dst % g.block_size) + g.block_size) % g.block_size) // g.block_size AS block_col,
  (((e.src % g.block_size) + g.block_size) % g.block_size)::INT AS row,
  (((e.dst % g.block_size) + g.block_size) % g.block_size)::INT AS col
FROM edges e JOIN graphs g ON g.graph_id = e.graph_id WHERE g.block_size >= 1
