SELECT user_id, marketplace, sku, cogs, fba_fee, amazon_fee_percent FROM product_costs
