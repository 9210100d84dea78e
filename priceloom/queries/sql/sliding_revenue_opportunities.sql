WITH due AS (FROM order_lines WHERE order_date <= (SELECT today FROM calendar))
FROM (WITH order_lines AS (FROM due) FROM (${revenue_opportunities}))
