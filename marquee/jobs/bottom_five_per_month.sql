-- Five worst monthly averages per month; ties by item.
WITH fact AS (
    SELECT DISTINCT user_id, item, CAST(rating AS DECIMAL(10,4)) AS rating,
           make_timestamp(CAST(event_timestamp AS BIGINT) * 1000000) AS event_timestamp
    FROM product_ratings
),
monthly AS (
    SELECT CAST(year(event_timestamp) AS VARCHAR) || '.' || CAST(month(event_timestamp) AS VARCHAR) AS year_month,
           year(event_timestamp) * 12 + month(event_timestamp) - 1 AS month_index,
           item,
           COUNT(*) AS rating_count,
           CAST(SUM(rating) AS DECIMAL(20,4)) AS rating_sum,
           CAST(SUM(rating) AS DOUBLE) / COUNT(*) AS avg_rating
    FROM fact
    WHERE rating IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT year_month, CAST(rn AS INTEGER) AS rn, item, avg_rating
FROM (SELECT *, row_number() OVER (PARTITION BY year_month ORDER BY avg_rating ASC, item ASC) AS rn FROM monthly)
WHERE rn <= 5
