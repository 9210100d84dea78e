WITH imported AS (
    FROM order_lines WHERE (timezone('UTC', imported_at)::DATE > (SELECT today FROM calendar)) IS NOT TRUE
), reported AS (FROM ad_reports WHERE report_date <= (SELECT today FROM calendar))
SELECT (SELECT today FROM calendar) AS as_of, *
FROM (WITH order_lines AS (FROM imported), ad_reports AS (FROM reported) FROM (${marketplace_summary}))
