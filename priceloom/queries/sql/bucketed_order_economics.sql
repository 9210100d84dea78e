-- uses: order_economics
FROM order_economics
