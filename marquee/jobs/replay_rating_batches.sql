-- Bulk loads replayed as keyed refreshes: per key, the rows of the latest load holding it.
WITH batches AS (
    SELECT DISTINCT user_id, item, CAST(rating AS DECIMAL(10,4)) AS rating,
           make_timestamp(CAST(event_timestamp AS BIGINT) * 1000000) AS event_timestamp, created_at
    FROM product_ratings
),
latest AS (
    SELECT *, max(created_at) OVER (PARTITION BY item, user_id, event_timestamp) AS last_load FROM batches
)
SELECT user_id, item, rating, event_timestamp FROM latest WHERE created_at = last_load
