-- uses: ad_opportunities
FROM ad_opportunities
