-- Orders with the transit hours of their route.
WITH order_rec AS (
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
)
SELECT msg_partition, msg_offset, hospital_id, vaccine_id, quantity, ts, transit_hours FROM routed
