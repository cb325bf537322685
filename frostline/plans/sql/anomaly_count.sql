-- Ledger rows whose anomaly score reaches 0.5.
WITH RECURSIVE factory_rec AS (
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
), factory_moves AS (
  SELECT vaccine_id_1 AS warehouse_id, vaccine_id_1 AS vaccine_id, 0 AS kind, 1 AS slot,
         CAST(quantity_id_1 AS BIGINT) AS delta, ts, msg_partition, msg_offset, timestamp FROM factory
  UNION ALL
  SELECT vaccine_id_2, vaccine_id_2, 0, 2, CAST(quantity_id_2 AS BIGINT), ts, msg_partition, msg_offset, timestamp
  FROM factory
), order_moves AS (
  SELECT vaccine_id AS warehouse_id, vaccine_id, 1 AS kind, 1 AS slot, -CAST(quantity AS BIGINT) AS delta, ts,
         msg_partition, msg_offset, timestamp FROM orders
), moves AS (
  SELECT * FROM (SELECT * FROM factory_moves UNION ALL SELECT * FROM order_moves)
  WHERE warehouse_id IS NOT NULL AND delta IS NOT NULL AND ts IS NOT NULL
), ordered AS (
  SELECT *, row_number() OVER (PARTITION BY warehouse_id ORDER BY ts, kind, msg_partition, msg_offset, slot) AS rn
  FROM moves
), walk(warehouse_id, rn, bal, skipped) AS (
  SELECT warehouse_id, CAST(0 AS BIGINT), CAST(0 AS BIGINT), false FROM (SELECT DISTINCT warehouse_id FROM moves)
  UNION ALL
  SELECT o.warehouse_id, o.rn,
         CASE WHEN o.kind = 1 AND w.bal = 0 THEN w.bal ELSE w.bal + o.delta END,
         o.kind = 1 AND w.bal = 0
  FROM walk w JOIN ordered o ON o.warehouse_id = w.warehouse_id AND o.rn = w.rn + 1
), ledger AS (
  SELECT o.warehouse_id, o.vaccine_id, o.kind, o.slot, o.msg_partition, o.msg_offset, o.ts, o.timestamp, o.delta,
         w.bal AS quantity, w.skipped, o.rn
  FROM ordered o JOIN walk w ON w.warehouse_id = o.warehouse_id AND w.rn = o.rn
)
, fit AS (SELECT min(quantity) AS lo, max(quantity) AS hi FROM ledger),
scaled AS (SELECT CASE WHEN fit.hi = fit.lo THEN 0.0 ELSE (l.quantity - fit.lo) / (fit.hi - fit.lo) END AS s FROM ledger l, fit)
SELECT count(*) FILTER (WHERE abs(s - (SELECT avg(s) FROM scaled)) >= 0.5) AS anomalies FROM scaled
