-- English region names of the seasonal mart with their Arabic names.
SELECT region_en, min(region_ar) AS region_ar
FROM ({seasonal_patterns}) AS s
WHERE region_en IS NOT NULL
GROUP BY region_en
