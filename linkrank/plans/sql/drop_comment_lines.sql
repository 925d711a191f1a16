SELECT graph_id, file_path, line_no, value FROM edge_lines WHERE NOT regexp_matches(value, '^[\x00-\x20]*//')
