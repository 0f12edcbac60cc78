-- Each item's largest rise; the earliest month wins a tie.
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
),
prev AS (
    SELECT *,
           lag(year_month) OVER w AS prev_year_month,
           lag(avg_rating) OVER w AS prev_avg_rating,
           lag(rating_sum) OVER w AS prev_sum,
           lag(rating_count) OVER w AS prev_count
    FROM monthly
    WINDOW w AS (PARTITION BY item ORDER BY month_index)
),
inc AS (
    SELECT year_month, month_index, item, prev_year_month,
           CAST(rating_sum * prev_count - prev_sum * rating_count AS DOUBLE)
               / CAST(rating_count * prev_count AS DOUBLE) AS increase_amount
    FROM prev
    WHERE prev_year_month IS NOT NULL AND rating_sum * prev_count > prev_sum * rating_count
),
best AS (
    SELECT item, year_month, increase_amount
    FROM (SELECT *, row_number() OVER (PARTITION BY item ORDER BY increase_amount DESC, month_index ASC) AS pick FROM inc)
    WHERE pick = 1
)
SELECT item, year_month, increase_amount FROM best
