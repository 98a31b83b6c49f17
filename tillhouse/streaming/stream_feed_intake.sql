SELECT DISTINCT *, len(string_split(line, '|'))::INT AS field_count FROM feed_lines
