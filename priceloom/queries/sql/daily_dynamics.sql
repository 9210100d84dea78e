-- uses: allocate_ads
SELECT user_id, marketplace, sku, order_date, max(currency_code) AS currency_code,
       sum(revenue)::DECIMAL(24, 2) AS revenue, sum(profit) AS profit, sum(ads_spend_allocated) AS ads_spend,
       if(sum(units) = 0, 0, sum(revenue) / sum(units)) AS price
FROM allocate_ads GROUP BY ALL
