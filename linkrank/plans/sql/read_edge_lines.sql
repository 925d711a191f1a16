SELECT graph_id, file_path, line_no, value FROM edge_lines
