-- uses: product_opportunities
FROM product_opportunities
