-- Per month: ratings, distinct raters and items, rated rows and mean rating.
WITH fact AS (
    SELECT DISTINCT user_id, item, CAST(rating AS DECIMAL(10,4)) AS rating,
           make_timestamp(CAST(event_timestamp AS BIGINT) * 1000000) AS event_timestamp
    FROM product_ratings
)
SELECT CAST(year(event_timestamp) AS VARCHAR) || '.' || CAST(month(event_timestamp) AS VARCHAR) AS year_month,
       COUNT(*) AS ratings,
       COUNT(DISTINCT user_id) AS users,
       COUNT(DISTINCT item) AS items,
       COUNT(rating) AS rated,
       AVG(CAST(rating AS DOUBLE)) AS avg_rating
FROM fact
WHERE event_timestamp IS NOT NULL
GROUP BY 1
