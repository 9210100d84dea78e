-- uses: trailing_ads
FROM trailing_ads
