-- uses: judged_cells
SELECT tab, sheet_row, column_name, cell, reason FROM judged_cells WHERE reason IS NOT NULL
