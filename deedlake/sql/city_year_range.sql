-- First and last sales year per city and region.
SELECT city, region_en, region_ar,
       min(year) AS base_year, max(year) AS latest_year,
       CAST(max(year) - min(year) AS INTEGER) AS year_span
FROM ({yearly_city_stats}) AS yearly
GROUP BY city, region_en, region_ar
