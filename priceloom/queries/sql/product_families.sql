WITH RECURSIVE listings AS (
    SELECT DISTINCT user_id, marketplace, sku, nullif(asin, '') AS asin
    FROM order_lines WHERE COLUMNS(['user_id', 'marketplace', 'sku']) IS NOT NULL
), reached (user_id, marketplace, origin, sku) AS (
    SELECT user_id, marketplace, sku, sku FROM listings
    UNION
    SELECT user_id, marketplace, origin, sharer.sku
    FROM reached JOIN listings USING (user_id, marketplace, sku) JOIN listings sharer USING (user_id, marketplace, asin)
)
SELECT user_id, marketplace, origin AS sku, min(reached.sku) AS family_sku, count(DISTINCT reached.sku) AS family_size,
       count(DISTINCT asin) AS family_asins
FROM reached JOIN listings USING (user_id, marketplace, sku) GROUP BY user_id, marketplace, origin
