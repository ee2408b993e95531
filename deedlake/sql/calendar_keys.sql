-- Each distinct clean sale date with its calendar keys.
SELECT DISTINCT date_gregorian, year, quarter, year_quarter FROM clean_sales
