-- Earliest record per keyed order message, with the records it stood for.
WITH rec AS (SELECT DISTINCT msg_offset, msg_partition, msg_key, value, msg_time FROM order_feed WHERE value IS NOT NULL)
SELECT arg_min(msg_offset, (msg_time, msg_partition, msg_offset)) AS msg_offset,
       arg_min(msg_partition, (msg_time, msg_partition, msg_offset)) AS msg_partition, msg_key, value,
       min(msg_time) AS msg_time, count(*) AS copies
FROM rec GROUP BY msg_key, value
