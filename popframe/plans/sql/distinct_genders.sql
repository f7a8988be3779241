-- Every gender value of the published history.
SELECT DISTINCT gender FROM published_population
