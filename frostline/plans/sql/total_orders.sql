-- Distinct order records.
SELECT count(*) AS total_orders FROM (SELECT DISTINCT msg_partition, msg_offset FROM order_feed)
