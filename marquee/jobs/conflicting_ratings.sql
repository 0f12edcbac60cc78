-- Refresh keys with two or more distinct non-NULL ratings.
WITH fact AS (
    SELECT DISTINCT user_id, item, CAST(rating AS DECIMAL(10,4)) AS rating,
           make_timestamp(CAST(event_timestamp AS BIGINT) * 1000000) AS event_timestamp
    FROM product_ratings
)
SELECT user_id, item, event_timestamp, list_sort(list(DISTINCT rating)) AS ratings
FROM fact
WHERE rating IS NOT NULL
GROUP BY user_id, item, event_timestamp
HAVING COUNT(DISTINCT rating) >= 2
