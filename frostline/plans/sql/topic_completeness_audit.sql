WITH landed AS (
  SELECT 'sensor' AS feed, msg_partition, msg_offset FROM sensor_feed
  UNION ALL SELECT 'order', msg_partition, msg_offset FROM order_feed
  UNION ALL SELECT 'factory', msg_partition, msg_offset FROM factory_feed),
steps AS (
  SELECT feed, msg_partition, msg_offset, count(*) AS copies,
         msg_offset - lag(msg_offset) OVER (PARTITION BY feed, msg_partition ORDER BY msg_offset) - 1 AS gap
  FROM landed GROUP BY feed, msg_partition, msg_offset)
SELECT feed, msg_partition, CAST(sum(copies) AS BIGINT) AS landed_rows, count(*) AS records,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       CAST(coalesce(sum(gap), 0) AS BIGINT) AS missing, count(*) FILTER (gap > 0) AS gaps,
       coalesce(max(gap), 0) AS largest_gap
FROM steps GROUP BY feed, msg_partition
