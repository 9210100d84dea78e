SELECT back, least(today, last_day(today - to_months(back::INT))) AS today
FROM (SELECT today, unnest(range(12)) AS back FROM calendar)
