-- All sales-file rows in the 14 clean columns, before the price and area filter.
SELECT region_ar, region_en, city, district, date_gregorian, year, quarter, year_quarter,
       property_classification, property_type, property_count, area, price, source_file
FROM ({cleaned_sales_rows}) AS cleaned_rows
