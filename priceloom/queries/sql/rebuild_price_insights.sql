-- uses: price_ranks
FROM price_ranks
