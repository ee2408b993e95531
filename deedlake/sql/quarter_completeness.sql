-- Share of each quarter's sales that was known after each day of deliveries.
WITH landed AS (
    SELECT c.year_quarter, CAST(f.landed_at AS DATE) AS landed_on, count(*) AS new_sales
    FROM clean_sales c JOIN source_files f ON f.file_name = c.source_file
    WHERE c.date_gregorian IS NOT NULL GROUP BY ALL
)
SELECT d.year_quarter, d.landed_on,
       date_diff('day', last_day(make_date(d.year_quarter // 100, d.year_quarter % 100 * 3, 1)), d.landed_on) AS days_after_quarter,
       d.new_sales, CAST(sum(e.new_sales) FILTER (e.landed_on <= d.landed_on) AS BIGINT) AS known_sales,
       sum(e.new_sales) FILTER (e.landed_on <= d.landed_on) / sum(e.new_sales) AS known_share
FROM landed d JOIN landed e ON e.year_quarter = d.year_quarter
GROUP BY d.year_quarter, d.landed_on, d.new_sales
