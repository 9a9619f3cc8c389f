SELECT DISTINCT 'year' AS filter_name, CAST(year AS VARCHAR) AS value FROM fact WHERE year IS NOT NULL
UNION SELECT DISTINCT 'segment', segment FROM fact WHERE segment IS NOT NULL
UNION SELECT DISTINCT 'city', city FROM fact WHERE city IS NOT NULL
