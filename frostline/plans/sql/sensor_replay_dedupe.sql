-- One row per distinct sensor record.
SELECT DISTINCT msg_offset, msg_partition, msg_key, value, msg_time FROM sensor_feed
