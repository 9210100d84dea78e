-- uses: rebuild_all_caches
FROM rebuild_all_caches
