-- Clean sales of one quarter key.
SELECT * FROM clean_sales WHERE year_quarter = {year_quarter}
