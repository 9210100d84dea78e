-- uses: source_orders
SELECT * FROM source_orders
WHERE sku IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL
  AND NOT contains(lower(coalesce(order_status, '')), 'cancel')
