-- Column name of every header cell of a sales file (null when the layout map lacks it).
WITH cells AS ({normalize_headers}),
header_map(layout, header_clean, column_name) AS (VALUES {header_map})
SELECT c.file_name, c.position, m.column_name
FROM cells c
JOIN ({route_layout}) AS r ON r.file_name = c.file_name AND r.layout <> 'skipped'
LEFT JOIN header_map m ON m.layout = r.layout AND m.header_clean = c.header_clean
