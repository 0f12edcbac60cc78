-- Rows of the feed's latest monthly partition (the first day of the month of 2014-11-15).
SELECT line_id, file_name, partition_date, line
FROM rating_feed_lines
WHERE partition_date = DATE '2014-11-01'
