-- Rating fact: distinct typed ratings; epoch seconds become UTC wall time.
SELECT DISTINCT
    user_id,
    item,
    CAST(rating AS DECIMAL(10,4)) AS rating,
    make_timestamp(CAST(event_timestamp AS BIGINT) * 1000000) AS event_timestamp
FROM product_ratings
