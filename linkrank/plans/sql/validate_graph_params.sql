SELECT graph_id, problem IS NULL AS valid, problem FROM (
  SELECT graph_id, CASE
    WHEN alpha IS NULL OR NOT isfinite(alpha) OR alpha < 0 OR alpha > 1 THEN 'alpha'
    WHEN max_iter IS NULL OR max_iter < 1 THEN 'max_iter'
    WHEN check_every IS NULL OR check_every < 1 THEN 'check_every'
    WHEN block_size IS NULL OR block_size < 1 THEN 'block_size'
    WHEN tol IS NOT NULL AND (NOT (isfinite(tol) OR isinf(tol)) OR tol <= 0) THEN 'tol'
  END AS problem FROM graphs)
