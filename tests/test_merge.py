from pyspark.sql import functions as F

from burstline import schemas
from burstline.operators.merge import dedupe_records, merge_sensors


def _feed(spark, rows, with_session=True):
    if with_session:
        ddl = "user_id string, time_ms long, session_id string, readings array<float>, kafka_partition int, " \
              "kafka_offset long, kafka_ts timestamp"
    else:
        ddl = "user_id string, time_ms long, readings array<float>, kafka_partition int, kafka_offset long, " \
              "kafka_ts timestamp"
    return spark.createDataFrame(rows, ddl)


def test_merge_tags_and_conforms(spark):
    import datetime as dt
    ts = dt.datetime(2026, 3, 2, 12, 0, 0, 123000)
    lin = _feed(spark, [("u1", 1, "s1", [0.1, 0.2, 0.3], 0, 5, ts), ("u1", 1, "s1", [0.1, 0.2, 0.3], 0, 5, ts)])
    acc = _feed(spark, [("u1", 2, [0.0, 0.0, 9.81], 0, 6, ts)], with_session=False)
    gyr = _feed(spark, [])
    light = _feed(spark, [("u2", 3, "s9", [320.0], 1, 7, ts)])
    merged = merge_sensors({"linear_acceleration": lin, "accelerometer": acc, "gyroscope": gyr, "light": light})
    assert merged.columns == schemas.READING_COLUMNS
    rows = merged.collect()
    assert len(rows) == 4
    assert sorted(r.sensor for r in rows) == ["accelerometer", "light", "linear_acceleration",
                                              "linear_acceleration"]
    assert [r.session_id for r in rows if r.sensor == "accelerometer"] == [""]
    light_row = [r for r in rows if r.sensor == "light"][0]
    assert light_row.readings == [320.0]
    assert light_row.arrival_ms == int(ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert dedupe_records(merged).count() == 3
    assert merged.where(F.col("sensor") == "gyroscope").count() == 0
