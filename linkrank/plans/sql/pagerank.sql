WITH RECURSIVE classified AS (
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
),
cells AS (SELECT * FROM edges),
sizes AS (SELECT graph_id, count(*)::DOUBLE AS n FROM node_set GROUP BY graph_id),
outw AS (SELECT graph_id, src, sum(abs(weight)) AS ow FROM cells GROUP BY graph_id, src),
p AS (SELECT c.graph_id, c.src, c.dst, c.weight / o.ow AS w FROM cells c JOIN outw o USING (graph_id, src) WHERE o.ow > 0),
st AS (SELECT s.graph_id, s.id, coalesce(o.ow, 0) = 0 AS dangling, z.n FROM node_set s JOIN sizes z USING (graph_id)
       LEFT JOIN outw o ON o.graph_id = s.graph_id AND o.src = s.id),
it(k, graph_id, id, rank, prev) AS (
  SELECT 0, graph_id, id, 1.0::DOUBLE / n, NULL::DOUBLE FROM st
  UNION ALL
  SELECT * FROM (
    WITH cur AS (SELECT * FROM it),
    dm AS (SELECT c.graph_id, sum(CASE WHEN s.dangling THEN c.rank ELSE 0 END) AS d
           FROM cur c JOIN st s ON s.graph_id = c.graph_id AND s.id = c.id GROUP BY c.graph_id),
    rc AS (SELECT p.graph_id, p.dst AS id, sum(p.w * c.rank) AS r FROM cur c JOIN p ON p.graph_id = c.graph_id AND p.src = c.id GROUP BY 1, 2)
    SELECT c.k + 1, c.graph_id, c.id, 0.85 * coalesce(rc.r, 0) + (0.85 * dm.d + 0.15) / s.n, c.rank
    FROM cur c JOIN st s ON s.graph_id = c.graph_id AND s.id = c.id
    JOIN dm ON dm.graph_id = c.graph_id
    LEFT JOIN rc ON rc.graph_id = c.graph_id AND rc.id = c.id
    WHERE c.k < 100)
)
SELECT graph_id, id, rank FROM it WHERE k = 100
