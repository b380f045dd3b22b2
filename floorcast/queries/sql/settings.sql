-- The run date, the Unicode white-space characters and the null markers.
SELECT DATE '2025-12-15' AS run_date,
       array_to_string(
           [chr(point::INT) FOR point IN
               [9, 10, 11, 12, 13, 32, 133, 160, 5760] || range(8192, 8203)
               || [8232, 8233, 8239, 8287, 12288]],
           '') AS blanks,
       ['nan', 'none', 'n/a', '<na>', 'nat', 'null', 'NaN', 'None', 'N/A', 'NULL', '-', ' ', '']
           AS null_markers
