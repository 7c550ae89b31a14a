SELECT page_id, url, status, CAST(pos - 2 AS INTEGER) AS row_pos,
       CAST(len(string_split_regex(piece, '(?i)<td[\s>/]')) - 1 AS INTEGER) AS n_cells
FROM (
  SELECT page_id, url, status, unnest(parts) AS piece, generate_subscripts(parts, 1) AS pos
  FROM (SELECT page_id, url, status, string_split_regex(body, '(?i)<tr[\s>/]') AS parts FROM bodies)
)
WHERE pos > 1
