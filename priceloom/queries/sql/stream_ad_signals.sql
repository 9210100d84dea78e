-- uses: ad_signals
FROM ad_signals
