-- Null counts of every clean column.
SELECT c.column_name, c.null_rows, t.total_rows
FROM (SELECT count(*) AS total_rows FROM clean_sales) AS t,
     (SELECT unnest(['region_ar', 'region_en', 'city', 'district', 'date_gregorian', 'year', 'quarter',
                     'year_quarter', 'property_classification', 'property_type', 'property_count',
                     'area', 'price', 'source_file']) AS column_name,
             unnest([count(*) FILTER (WHERE region_ar IS NULL), count(*) FILTER (WHERE region_en IS NULL),
                     count(*) FILTER (WHERE city IS NULL), count(*) FILTER (WHERE district IS NULL),
                     count(*) FILTER (WHERE date_gregorian IS NULL), count(*) FILTER (WHERE year IS NULL),
                     count(*) FILTER (WHERE quarter IS NULL), count(*) FILTER (WHERE year_quarter IS NULL),
                     count(*) FILTER (WHERE property_classification IS NULL),
                     count(*) FILTER (WHERE property_type IS NULL),
                     count(*) FILTER (WHERE property_count IS NULL), count(*) FILTER (WHERE area IS NULL),
                     count(*) FILTER (WHERE price IS NULL), count(*) FILTER (WHERE source_file IS NULL)]) AS null_rows
      FROM clean_sales) AS c
