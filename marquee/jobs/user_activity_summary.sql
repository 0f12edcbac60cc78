-- Per rater: activity and rating habits.
WITH fact AS (
    SELECT DISTINCT user_id, item, CAST(rating AS DECIMAL(10,4)) AS rating,
           make_timestamp(CAST(event_timestamp AS BIGINT) * 1000000) AS event_timestamp
    FROM product_ratings
)
SELECT user_id,
       COUNT(*) AS ratings,
       COUNT(DISTINCT item) AS items,
       MIN(event_timestamp) AS first_event,
       MAX(event_timestamp) AS last_event,
       AVG(CAST(rating AS DOUBLE)) AS avg_rating,
       COUNT(DISTINCT CAST(year(event_timestamp) AS VARCHAR) || '.' || CAST(month(event_timestamp) AS VARCHAR)) AS active_months
FROM fact
GROUP BY user_id
