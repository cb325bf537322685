-- Sensor records decoded with the fixed sensor schema, one row per distinct record.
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
)
SELECT msg_partition, msg_offset, msg_time, vehicle_id, temperature, humidity, radiation, speed, latitude, longitude, timestamp, ts FROM sensor
