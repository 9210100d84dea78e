SELECT id, user_id, seller_connection_id, marketplace, marketplace_id, sku, asin, order_date, price, quantity,
       currency_code, order_status, imported_at
FROM order_lines
