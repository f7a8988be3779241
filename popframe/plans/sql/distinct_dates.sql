-- Every month of the published history, numbered newest first.
SELECT date, CAST(row_number() OVER (ORDER BY date DESC) AS INTEGER) AS ordinal
FROM (SELECT DISTINCT date FROM published_population)
