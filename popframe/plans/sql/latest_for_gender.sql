-- Newest month's rows of the first gender in selector (descending) order.
SELECT * FROM published_population
WHERE date = (SELECT max(date) FROM published_population)
  AND gender = (SELECT max(gender) FROM published_population)
