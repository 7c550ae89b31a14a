-- steps: bodies, rows
SELECT page_id, row_pos, n_cells FROM rows
