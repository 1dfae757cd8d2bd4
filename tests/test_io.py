import tempfile

from burstline import schemas
from burstline.plans.flow import sensor_pipeline
from burstline.sources.feeds import read_sensor
from burstline.sources.sinks import write_output


def test_json_round_trip_keeps_special_values(spark):
    import datetime as dt
    folder = tempfile.mkdtemp(prefix="burstline-test-")
    ts = dt.datetime(2026, 3, 2, 1, 2, 3, 456000)
    rows = [("u1", 1, "", [float("nan"), float("inf"), -0.0], 0, 1, ts), ("u2", 2, "s", [], 0, 2, ts),
            (None, 3, "é", [1.5], 1, 3, ts)]
    df = spark.createDataFrame(rows, schemas.FEED)
    write_output(df, f"{folder}/light", fmt="json")
    back = read_sensor(spark, folder, "light", fmt="json").collect()
    got = {r.time_ms: r for r in back}
    assert str(got[1].readings) == str([float("nan"), float("inf"), -0.0])
    assert got[1].session_id == "" and got[2].readings == [] and got[3].user_id is None
    assert got[3].kafka_ts == ts


def test_parquet_stream_and_batch_read_agree(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    batch = read_sensor(spark, folder, "light").count()
    out = tempfile.mkdtemp(prefix="burstline-test-")
    query = write_output(read_sensor(spark, folder, "light", streaming=True), f"{out}/sink", f"{out}/ck")
    query.awaitTermination()
    assert spark.read.schema(schemas.FEED).parquet(f"{out}/sink").count() == batch


def test_command_line_runs_a_job(spark, data_dir, capsys):
    from burstline.__main__ import jobs, main

    assert "recording_stats" in jobs() and "sensor_pipeline" not in jobs()
    main(["quantized_readings", f"{data_dir}/sf0.001", "--master", "local[2]"])
    assert "quantized_readings: " in capsys.readouterr().out
