SELECT * EXCLUDE (processed_at) FROM line_changes WHERE operation <> 3
