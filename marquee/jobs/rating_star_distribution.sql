-- Per month: ratings, counts per star value 1-5, out-of-range and missing ratings.
WITH fact AS (
    SELECT DISTINCT user_id, item, CAST(rating AS DECIMAL(10,4)) AS rating,
           make_timestamp(CAST(event_timestamp AS BIGINT) * 1000000) AS event_timestamp
    FROM product_ratings
)
SELECT CAST(year(event_timestamp) AS VARCHAR) || '.' || CAST(month(event_timestamp) AS VARCHAR) AS year_month,
       COUNT(*) AS ratings,
       COUNT(*) FILTER (WHERE rating = 1) AS stars_1,
       COUNT(*) FILTER (WHERE rating = 2) AS stars_2,
       COUNT(*) FILTER (WHERE rating = 3) AS stars_3,
       COUNT(*) FILTER (WHERE rating = 4) AS stars_4,
       COUNT(*) FILTER (WHERE rating = 5) AS stars_5,
       COUNT(*) FILTER (WHERE rating IS NOT NULL AND rating NOT IN (1, 2, 3, 4, 5)) AS out_of_range,
       COUNT(*) FILTER (WHERE rating IS NULL) AS missing
FROM fact
WHERE event_timestamp IS NOT NULL
GROUP BY 1
