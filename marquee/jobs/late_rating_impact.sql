-- Per month and side: late ratings and the best/worst-five positions that differ between
-- rankings from on-time ratings and from all ratings.
WITH typed AS (
    SELECT user_id, item, CAST(rating AS DECIMAL(10,4)) AS rating,
           make_timestamp(CAST(event_timestamp AS BIGINT) * 1000000) AS event_timestamp, created_at
    FROM product_ratings
),
firsts AS (
    SELECT user_id, item, rating, event_timestamp, MIN(created_at) AS first_load
    FROM typed GROUP BY ALL
),
flagged AS (
    SELECT *, COALESCE(first_load > last_day(CAST(event_timestamp AS DATE)) + INTERVAL 31 DAY, false) AS late FROM firsts
),
stats AS (
    SELECT 'before' AS version, CAST(year(event_timestamp) AS VARCHAR) || '.' || CAST(month(event_timestamp) AS VARCHAR) AS year_month,
           item, CAST(SUM(rating) AS DOUBLE) / COUNT(*) AS avg_rating
    FROM flagged WHERE NOT late AND rating IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY 1, 2, 3
    UNION ALL
    SELECT 'after', CAST(year(event_timestamp) AS VARCHAR) || '.' || CAST(month(event_timestamp) AS VARCHAR),
           item, CAST(SUM(rating) AS DOUBLE) / COUNT(*)
    FROM flagged WHERE rating IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY 1, 2, 3
),
ranked AS (
    SELECT version, year_month, 'Top' AS side, item,
           row_number() OVER (PARTITION BY version, year_month ORDER BY avg_rating DESC, item) AS rn FROM stats
    UNION ALL
    SELECT version, year_month, 'Bottom', item,
           row_number() OVER (PARTITION BY version, year_month ORDER BY avg_rating, item) FROM stats
),
b AS (SELECT * FROM ranked WHERE version = 'before' AND rn <= 5),
a AS (SELECT * FROM ranked WHERE version = 'after' AND rn <= 5),
changed AS (
    SELECT COALESCE(b.year_month, a.year_month) AS year_month, COALESCE(b.side, a.side) AS side,
           COUNT(*) FILTER (WHERE b.item IS DISTINCT FROM a.item) AS positions_changed
    FROM b FULL JOIN a ON a.year_month = b.year_month AND a.side = b.side AND a.rn = b.rn
    GROUP BY 1, 2
),
lates AS (
    SELECT CAST(year(event_timestamp) AS VARCHAR) || '.' || CAST(month(event_timestamp) AS VARCHAR) AS year_month,
           COUNT(*) AS late_ratings
    FROM flagged WHERE late AND rating IS NOT NULL GROUP BY 1
)
SELECT c.year_month, c.side, COALESCE(l.late_ratings, 0) AS late_ratings, c.positions_changed
FROM changed c LEFT JOIN lates l ON l.year_month = c.year_month
