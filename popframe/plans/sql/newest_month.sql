-- The newest date of the published table; no row when it is empty.
SELECT max(date) AS date FROM published_population HAVING max(date) IS NOT NULL
