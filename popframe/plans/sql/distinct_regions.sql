-- Every region of the published history.
SELECT DISTINCT region FROM published_population
