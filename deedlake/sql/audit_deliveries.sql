-- Row counts of each sales file, and how its clean sales fit the quarter in its name.
WITH sale AS (
    SELECT *, coalesce(price > 0 AND area > 0, false) AS kept FROM conformed_sales
), file AS (
    SELECT source_file FROM sale
    UNION SELECT file_name FROM source_files WHERE file_name LIKE 'MOJ-Sales-%.csv'
), named AS (
    SELECT source_file, TRY_CAST(replace(regexp_extract(source_file, '[0-9][0-9][0-9][0-9]-Q[1-4]'), '-Q', '0') AS INTEGER) AS named_year_quarter
    FROM file
)
SELECT source_file, named_year_quarter,
       count(kept) AS rows_read, count(*) FILTER (WHERE NOT kept) AS rows_rejected, count(*) FILTER (WHERE kept) AS rows_kept,
       count(*) FILTER (WHERE kept AND year_quarter IS NULL) AS undated_rows,
       count(*) FILTER (WHERE kept AND region_en = 'Unknown') AS unmapped_rows,
       count(*) FILTER (WHERE kept AND year_quarter = named_year_quarter) AS matching_rows,
       (SELECT s.year_quarter FROM sale AS s WHERE s.source_file = named.source_file AND s.kept AND s.year_quarter IS NOT NULL
        GROUP BY s.year_quarter ORDER BY count(*) DESC, s.year_quarter LIMIT 1) AS main_year_quarter
FROM named LEFT JOIN sale USING (source_file)
GROUP BY source_file, named_year_quarter
