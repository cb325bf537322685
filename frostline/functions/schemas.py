"""Fixed message and table schemas.

Message schemas are declared by hand, never inferred: every field is nullable
and a field of the wrong JSON type decodes to null instead of failing the row.
"""

from pyspark.sql import types as T

# Landed broker records: one row per record as it arrived.
FEED_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("msg_time", T.TimestampType()),
])

# Vehicle sensor message. The location object is read as a struct so that a
# bad coordinate nulls only that coordinate; extra keys such as altitude and
# extra fields such as a firmware version are ignored.
SENSOR_MESSAGE = T.StructType([
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("radiation", T.DoubleType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("location", T.StructType([
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ])),
    T.StructField("timestamp", T.StringType()),
])

# Hospital order message.
ORDER_MESSAGE = T.StructType([
    T.StructField("hospital_id", T.IntegerType()),
    T.StructField("vaccine_id", T.IntegerType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("expected_delivery", T.StringType()),
])

# Factory update message: two shipment lines per update.
FACTORY_MESSAGE = T.StructType([
    T.StructField("factory_id", T.IntegerType()),
    T.StructField("vaccine_id_1", T.IntegerType()),
    T.StructField("quantity_id_1", T.IntegerType()),
    T.StructField("batch_id_1", T.IntegerType()),
    T.StructField("vaccine_id_2", T.IntegerType()),
    T.StructField("quantity_id_2", T.IntegerType()),
    T.StructField("batch_id_2", T.IntegerType()),
    T.StructField("timestamp", T.StringType()),
])

# Stock movement: one change to one warehouse's stock.
MOVEMENT_COLUMNS = ["warehouse_id", "vaccine_id", "kind", "slot", "delta", "ts",
                    "msg_partition", "msg_offset"]

RECEIPT = 0  # kind of a factory receipt line
ORDER = 1    # kind of a hospital order deduction
