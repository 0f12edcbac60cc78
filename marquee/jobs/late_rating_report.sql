-- Per load date: rows, late rows (over 31 days after the event month), early rows, undated rows.
WITH r AS (
    SELECT created_at, CAST(make_timestamp(CAST(event_timestamp AS BIGINT) * 1000000) AS DATE) AS event_date
    FROM product_ratings
)
SELECT created_at,
       COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE created_at > last_day(event_date) + INTERVAL 31 DAY) AS late_rows,
       COUNT(*) FILTER (WHERE created_at < event_date) AS early_rows,
       COUNT(*) FILTER (WHERE event_date IS NULL) AS undated_rows
FROM r
GROUP BY created_at
