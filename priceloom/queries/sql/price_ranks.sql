-- uses: price_insights
SELECT *,
       row_number() OVER (product ORDER BY round(profit_per_day, 6) DESC NULLS LAST, price) AS profit_rank,
       row_number() OVER (product ORDER BY round(revenue_per_day, 6) DESC, price) AS revenue_rank,
       if(is_modeling_price_point, row_number() OVER (kind ORDER BY round(profit_per_day, 6) DESC, price), NULL)
           AS modeling_profit_rank,
       if(is_modeling_price_point, row_number() OVER (kind ORDER BY round(revenue_per_day, 6) DESC, price), NULL)
           AS modeling_revenue_rank
FROM price_insights
WINDOW product AS (PARTITION BY user_id, marketplace, sku),
       kind AS (PARTITION BY user_id, marketplace, sku, is_modeling_price_point)
