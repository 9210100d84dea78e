-- uses: marketplace_summary
FROM marketplace_summary
