-- uses: valid_orders
WITH lines AS (
    SELECT user_id, marketplace, price * quantity AS revenue,
           coalesce(make_timestamp(epoch_us(imported_at))::DATE, '-infinity') AS loaded,
           CASE WHEN id IN (SELECT id FROM valid_orders) AND user_id IS NOT NULL AND marketplace IS NOT NULL
                THEN order_date END AS sold
    FROM source_orders
),
seen AS (
    SELECT loads.*, loaded, sold, revenue,
           max(if(sold > today, today, sold)) OVER each_load AS end_after,
           max(if(sold > today, today, sold)) FILTER (loaded < load_day) OVER each_load AS end_before
    FROM (SELECT DISTINCT loaded AS load_day, user_id, marketplace FROM lines) loads
    JOIN lines ON lines.user_id IS NOT DISTINCT FROM loads.user_id
              AND lines.marketplace IS NOT DISTINCT FROM loads.marketplace AND loaded <= load_day
    CROSS JOIN calendar
    WINDOW each_load AS (PARTITION BY load_day, loads.user_id, loads.marketplace)
),
placed AS (
    SELECT *, coalesce(end_after - sold BETWEEN 0 AND 59, false) AS is_in,
           coalesce(loaded < load_day AND end_before - sold BETWEEN 0 AND 59, false) AS was_in
    FROM seen
)
SELECT nullif(load_day, '-infinity') AS load_date, user_id, marketplace,
       count(*) FILTER (loaded = load_day) AS loaded_lines, count(*) AS ledger_lines, end_after AS period_end,
       count(*) FILTER (is_in) AS window_lines,
       coalesce(sum(revenue) FILTER (is_in), 0)::DECIMAL(24, 2) AS window_revenue,
       count(*) FILTER (is_in AND NOT was_in) AS entered_lines, count(*) FILTER (was_in AND NOT is_in) AS expired_lines
FROM placed GROUP BY ALL
