-- Arrival lag per feed and day of arrival.
WITH sensor_rec AS (
  SELECT msg_partition, msg_offset, any_value(msg_time) AS msg_time, any_value(msg_key) AS msg_key,
         any_value(value) AS value
  FROM sensor_feed GROUP BY msg_partition, msg_offset
), sensor_obj AS (
  SELECT *, CASE WHEN json_valid(try(decode(value))) AND json_type(try(decode(value))) = 'OBJECT'
                 THEN try(decode(value)) END AS o
  FROM sensor_rec
), sensor_raw AS (
  SELECT msg_partition, msg_offset, msg_time, value, o,
    CASE WHEN json_type(o, '$.vehicle_id') IN ('VARCHAR','BIGINT','UBIGINT','DOUBLE','HUGEINT')
         THEN json_extract_string(o, '$.vehicle_id') END AS vehicle_id,
    CASE WHEN json_type(o, '$.temperature') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract_string(o, '$.temperature') AS DOUBLE) END AS temperature,
    CASE WHEN json_type(o, '$.humidity') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract_string(o, '$.humidity') AS DOUBLE) END AS humidity,
    CASE WHEN json_type(o, '$.radiation') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract_string(o, '$.radiation') AS DOUBLE) END AS radiation,
    CASE WHEN json_type(o, '$.speed') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract_string(o, '$.speed') AS DOUBLE) END AS speed,
    CASE WHEN json_type(o, '$.location') = 'OBJECT' THEN
      CASE WHEN json_type(o, '$.location.latitude') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract_string(o, '$.location.latitude') AS DOUBLE) END END AS latitude,
    CASE WHEN json_type(o, '$.location') = 'OBJECT' THEN
      CASE WHEN json_type(o, '$.location.longitude') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') THEN CAST(json_extract_string(o, '$.location.longitude') AS DOUBLE) END END AS longitude,
    CASE WHEN json_type(o, '$.timestamp') = 'VARCHAR' THEN json_extract_string(o, '$.timestamp') END AS timestamp
  FROM sensor_obj
), sensor AS (
  SELECT *, CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(timestamp, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts FROM sensor_raw
), flagged AS (
  SELECT *, coalesce(temperature < 2, false) OR coalesce(temperature > 8, false)
            OR coalesce(humidity >= 55, false) OR coalesce(radiation >= 1380, false) AS violation_flag
  FROM sensor
),
order_rec AS (
  SELECT msg_partition, msg_offset, any_value(msg_time) AS msg_time, any_value(msg_key) AS msg_key,
         any_value(value) AS value
  FROM order_feed GROUP BY msg_partition, msg_offset
), order_obj AS (
  SELECT *, CASE WHEN json_valid(try(decode(value))) AND json_type(try(decode(value))) = 'OBJECT'
                 THEN try(decode(value)) END AS o
  FROM order_rec
), order_raw AS (
  SELECT msg_partition, msg_offset, msg_time, value, o,
    CASE WHEN json_type(o, '$.hospital_id') IN ('BIGINT','UBIGINT') AND TRY_CAST(json_extract_string(o, '$.hospital_id') AS INTEGER) IS NOT NULL THEN CAST(json_extract_string(o, '$.hospital_id') AS INTEGER) END AS hospital_id,
    CASE WHEN json_type(o, '$.vaccine_id') IN ('BIGINT','UBIGINT') AND TRY_CAST(json_extract_string(o, '$.vaccine_id') AS INTEGER) IS NOT NULL THEN CAST(json_extract_string(o, '$.vaccine_id') AS INTEGER) END AS vaccine_id,
    CASE WHEN json_type(o, '$.quantity') IN ('BIGINT','UBIGINT') AND TRY_CAST(json_extract_string(o, '$.quantity') AS INTEGER) IS NOT NULL THEN CAST(json_extract_string(o, '$.quantity') AS INTEGER) END AS quantity,
    CASE WHEN json_type(o, '$.timestamp') = 'VARCHAR' THEN json_extract_string(o, '$.timestamp') END AS timestamp,
    CASE WHEN json_type(o, '$.expected_delivery') = 'VARCHAR' THEN json_extract_string(o, '$.expected_delivery') END AS expected_delivery
  FROM order_obj
), orders AS (
  SELECT *, vaccine_id AS warehouse_id, CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(timestamp, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts, CASE WHEN regexp_full_match(expected_delivery, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(expected_delivery, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS expected_ts
  FROM order_raw
), routed AS (
  SELECT orders.*, r.transit_hours, r.route_id
  FROM orders LEFT JOIN routes r ON r.warehouse_id = orders.vaccine_id AND r.hospital_id = orders.hospital_id
), estimated AS (
  SELECT *, ts + to_hours(transit_hours) AS estimated_ts,
         strftime(ts + to_hours(transit_hours), '%Y-%m-%d %H:%M:%S') AS estimated_delivery,
         CAST(epoch(expected_ts) - epoch(ts + to_hours(transit_hours)) AS BIGINT) AS slack_s
  FROM routed
),
factory_rec AS (
  SELECT msg_partition, msg_offset, any_value(msg_time) AS msg_time, any_value(msg_key) AS msg_key,
         any_value(value) AS value
  FROM factory_feed GROUP BY msg_partition, msg_offset
), factory_obj AS (
  SELECT *, CASE WHEN json_valid(try(decode(value))) AND json_type(try(decode(value))) = 'OBJECT'
                 THEN try(decode(value)) END AS o
  FROM factory_rec
), factory_raw AS (
  SELECT msg_partition, msg_offset, msg_time, value, o,
    CASE WHEN json_type(o, '$.factory_id') IN ('BIGINT','UBIGINT') AND TRY_CAST(json_extract_string(o, '$.factory_id') AS INTEGER) IS NOT NULL THEN CAST(json_extract_string(o, '$.factory_id') AS INTEGER) END AS factory_id,
    CASE WHEN json_type(o, '$.vaccine_id_1') IN ('BIGINT','UBIGINT') AND TRY_CAST(json_extract_string(o, '$.vaccine_id_1') AS INTEGER) IS NOT NULL THEN CAST(json_extract_string(o, '$.vaccine_id_1') AS INTEGER) END AS vaccine_id_1,
    CASE WHEN json_type(o, '$.quantity_id_1') IN ('BIGINT','UBIGINT') AND TRY_CAST(json_extract_string(o, '$.quantity_id_1') AS INTEGER) IS NOT NULL THEN CAST(json_extract_string(o, '$.quantity_id_1') AS INTEGER) END AS quantity_id_1,
    CASE WHEN json_type(o, '$.batch_id_1') IN ('BIGINT','UBIGINT') AND TRY_CAST(json_extract_string(o, '$.batch_id_1') AS INTEGER) IS NOT NULL THEN CAST(json_extract_string(o, '$.batch_id_1') AS INTEGER) END AS batch_id_1,
    CASE WHEN json_type(o, '$.vaccine_id_2') IN ('BIGINT','UBIGINT') AND TRY_CAST(json_extract_string(o, '$.vaccine_id_2') AS INTEGER) IS NOT NULL THEN CAST(json_extract_string(o, '$.vaccine_id_2') AS INTEGER) END AS vaccine_id_2,
    CASE WHEN json_type(o, '$.quantity_id_2') IN ('BIGINT','UBIGINT') AND TRY_CAST(json_extract_string(o, '$.quantity_id_2') AS INTEGER) IS NOT NULL THEN CAST(json_extract_string(o, '$.quantity_id_2') AS INTEGER) END AS quantity_id_2,
    CASE WHEN json_type(o, '$.batch_id_2') IN ('BIGINT','UBIGINT') AND TRY_CAST(json_extract_string(o, '$.batch_id_2') AS INTEGER) IS NOT NULL THEN CAST(json_extract_string(o, '$.batch_id_2') AS INTEGER) END AS batch_id_2,
    CASE WHEN json_type(o, '$.timestamp') = 'VARCHAR' THEN json_extract_string(o, '$.timestamp') END AS timestamp
  FROM factory_obj
), factory AS (
  SELECT *, CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(timestamp, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts FROM factory_raw
)
, lags AS (
  SELECT 'sensor' AS feed, msg_time, ts FROM sensor
  UNION ALL SELECT 'order', msg_time, ts FROM orders
  UNION ALL SELECT 'factory', msg_time, ts FROM factory
), lagged AS (
  SELECT feed, CAST(msg_time AS DATE) AS day, ts, (epoch_us(msg_time) - epoch_us(ts)) / 1e6 AS lag FROM lags
)
SELECT feed, day, count(*) AS records, count(*) FILTER (WHERE ts IS NULL) AS no_time,
       count(*) FILTER (WHERE lag > 300) AS late_5m, count(*) FILTER (WHERE lag > 3600) AS late_1h,
       count(*) FILTER (WHERE lag < 0) AS early, max(lag) AS max_lag_s
FROM lagged GROUP BY feed, day
