-- Raw ratings table: every delivered row with declared types.
SELECT
    CAST(user_id AS VARCHAR) AS user_id,
    CAST(item AS VARCHAR) AS item,
    CAST(rating AS DECIMAL(10,4)) AS rating,
    CAST(event_timestamp AS DECIMAL(18,6)) AS event_timestamp,
    created_at
FROM product_ratings
