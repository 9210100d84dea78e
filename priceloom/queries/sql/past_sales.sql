-- uses: valid_orders
SELECT *, price::DECIMAL(24, 2) * quantity AS revenue FROM valid_orders
WHERE user_id IS NOT NULL AND marketplace IS NOT NULL AND order_date <= (SELECT today FROM calendar)
