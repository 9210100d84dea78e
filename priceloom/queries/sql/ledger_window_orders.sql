-- uses: window_orders
FROM window_orders
