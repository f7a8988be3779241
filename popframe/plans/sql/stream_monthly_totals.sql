-- Final state of the landing stream: per (date, region), the sum of the 101
-- counts of each key's resolved row (earliest-landed delivery), all genders.
-- {cleaned_lines}
SELECT date, region, CAST(sum(list_sum(counts)) AS BIGINT) AS monthly_total FROM resolved GROUP BY date, region
