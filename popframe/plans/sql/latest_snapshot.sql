-- Every stored row of the newest month.
SELECT * FROM published_population
WHERE date = (SELECT max(date) FROM published_population)
