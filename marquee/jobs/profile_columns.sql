-- Column profile of the bulk ratings: one row per column.
SELECT 'user_id' AS column_name, 'string' AS data_type, COUNT(*) AS row_count,
       COUNT(*) - COUNT(user_id) AS null_count, COUNT(DISTINCT user_id) AS distinct_count,
       CAST(NULL AS DOUBLE) AS min_number, CAST(NULL AS DOUBLE) AS max_number,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev,
       MIN(user_id) AS min_text, MAX(user_id) AS max_text,
       CAST(MIN(length(user_id)) AS INTEGER) AS min_length, CAST(MAX(length(user_id)) AS INTEGER) AS max_length
FROM product_ratings
UNION ALL
SELECT 'item', 'string', COUNT(*), COUNT(*) - COUNT(item), COUNT(DISTINCT item),
       NULL, NULL, NULL, NULL, MIN(item), MAX(item),
       CAST(MIN(length(item)) AS INTEGER), CAST(MAX(length(item)) AS INTEGER)
FROM product_ratings
UNION ALL
SELECT 'rating', 'double', COUNT(*), COUNT(*) - COUNT(rating), COUNT(DISTINCT rating),
       MIN(rating), MAX(rating), AVG(rating), STDDEV_SAMP(rating), NULL, NULL, NULL, NULL
FROM product_ratings
UNION ALL
SELECT 'event_timestamp', 'bigint', COUNT(*), COUNT(*) - COUNT(event_timestamp), COUNT(DISTINCT event_timestamp),
       MIN(event_timestamp), MAX(event_timestamp), AVG(event_timestamp), STDDEV_SAMP(event_timestamp),
       NULL, NULL, NULL, NULL
FROM product_ratings
UNION ALL
SELECT 'created_at', 'date', COUNT(*), COUNT(*) - COUNT(created_at), COUNT(DISTINCT created_at),
       NULL, NULL, NULL, NULL, strftime(MIN(created_at), '%Y-%m-%d'), strftime(MAX(created_at), '%Y-%m-%d'),
       NULL, NULL
FROM product_ratings
