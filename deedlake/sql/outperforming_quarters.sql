-- Years in which a region's quarter beat the year's average quarter, and the mean ratio to it.
WITH counts AS (
    SELECT region_en, year, quarter, count(*) AS sales FROM staged_sales GROUP BY ALL
), rated AS (
    SELECT *, avg(sales) OVER (PARTITION BY region_en, year) AS average FROM counts
)
SELECT region_en, quarter, CAST(count(*) AS INTEGER) AS years_observed,
       CAST(count(*) FILTER (WHERE sales > average) AS INTEGER) AS years_above, avg(sales / average) AS seasonal_index
FROM rated GROUP BY ALL
