-- uses: past_sales
WITH sold AS (
    SELECT user_id, marketplace, sku, order_date, count(*) AS lines, sum(revenue) AS revenue
    FROM past_sales GROUP BY ALL
), readings AS (
    SELECT user_id, marketplace, sku, stock_date AS order_date, max(available_units) <= 0 AS empty,
           bool_or(ifnull(is_listed, true)) AS listed
    FROM stock_levels
    WHERE sku IS NOT NULL AND available_units IS NOT NULL AND stock_date <= (FROM calendar) GROUP BY ALL
), idle AS (FROM readings ANTI JOIN sold USING (user_id, marketplace, sku, order_date)),
trade AS (
    SELECT user_id, marketplace, sku, here.order_date AS last_sale, min(other.order_date) AS launch,
           min(other.order_date) FILTER (other.order_date > here.order_date) AS resumed,
           count(*) FILTER (here.order_date - other.order_date BETWEEN 0 AND 59) AS selling_days,
           sum(other.lines) FILTER (here.order_date - other.order_date BETWEEN 0 AND 59) AS lines,
           sum(other.revenue) FILTER (here.order_date - other.order_date BETWEEN 0 AND 59) AS revenue
    FROM sold here JOIN sold other USING (user_id, marketplace, sku) GROUP BY ALL
), spans AS (
    SELECT *, greatest(launch, last_sale - 59) AS since, ifnull(resumed - 1, today) AS last_day FROM trade, calendar
), gaps AS (
    SELECT spans.*, count(*) FILTER (order_date BETWEEN since AND last_sale AND (empty OR NOT listed)) AS unavailable,
           count(*) FILTER (order_date BETWEEN last_sale AND last_day) AS read_days,
           count(*) FILTER (order_date BETWEEN last_sale AND last_day AND empty AND listed) AS empty_days,
           count(*) FILTER (order_date BETWEEN last_sale AND last_day AND NOT listed) AS unlisted_days
    FROM spans LEFT JOIN idle USING (user_id, marketplace, sku) WHERE last_day > last_sale GROUP BY ALL
), facts AS (
    SELECT *, (last_day - last_sale)::INT AS days, resumed IS NULL AS ongoing,
           last_sale - since + 1 - unavailable AS days_on_sale,
           EXISTS (FROM readings r WHERE (r.user_id, r.marketplace, r.sku) = (g.user_id, g.marketplace, g.sku)
                   AND g.last_sale - r.order_date BETWEEN 0 AND 59) AS was_read
    FROM gaps g
    JOIN (SELECT user_id, marketplace, max(order_date) AS last_trade FROM sold GROUP BY ALL)
        USING (user_id, marketplace)
    LEFT JOIN (SELECT user_id, marketplace, max(order_date) AS last_reading FROM readings GROUP BY ALL)
        USING (user_id, marketplace)
), causes AS (
    SELECT *, CASE WHEN unlisted_days > read_days / 2 THEN 'delisted'
                   WHEN ongoing AND today - last_trade >= 14 THEN 'seller_stopped'
                   WHEN ongoing AND (days > 60 OR read_days = 0 AND was_read AND last_reading > last_sale)
                       THEN 'delisted'
                   WHEN empty_days > 0 THEN 'stockout' WHEN read_days > days / 2 THEN 'in_stock'
                   ELSE 'probable_stockout' END AS cause,
           CASE cause WHEN 'stockout' THEN empty_days / read_days WHEN 'probable_stockout' THEN 1 END AS share_out
    FROM facts WHERE selling_days >= 5 AND (empty_days > 0 OR lines * days >= 10 * days_on_sale)
)
SELECT user_id, marketplace, sku, last_sale + 1 AS first_day, last_day, days, ongoing, cause,
       share_out * days * lines / days_on_sale AS missed_lines,
       share_out * days * revenue / days_on_sale AS missed_revenue
FROM causes
