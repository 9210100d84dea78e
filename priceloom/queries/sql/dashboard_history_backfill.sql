-- uses: month_ends
(WITH calendar AS (FROM month_ends WHERE back = 3) FROM (${summary_as_known}))
UNION ALL (WITH calendar AS (FROM month_ends WHERE back = 2) FROM (${summary_as_known}))
UNION ALL (WITH calendar AS (FROM month_ends WHERE back = 1) FROM (${summary_as_known}))
UNION ALL (${summary_as_known})
