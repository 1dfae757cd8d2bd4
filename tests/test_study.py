"""Study jobs: pseudonyms, erasure and the odd cases of cleaning and fusion."""

import hashlib
import hmac
import os

from pyspark.sql import functions as F

from burstline import schemas
from burstline.operators import study
from burstline.plans import reports, service
from burstline.plans import study as jobs
from burstline.plans.common import merged_readings
from tests.conftest import readings_df

T0 = 1_772_409_600_000


def test_cleaning_again_changes_nothing(spark):
    ok = [0.0, 1.0, 2.0]
    rows = readings_df(spark, [
        (" Ann ", T0, "s", ok, "accelerometer", 5, 1, 0),
        ("ann", T0, "s", [-0.0, 1.0, 2.0], "accelerometer", 4, 9, 0),  # the same reading, sent earlier
        ("ann", T0 // 1000, "s", ok, "accelerometer", 3, 3, 0),        # clock in seconds
        ("ann", 0, "s", ok, "accelerometer", 3, 4, 0), ("  ", T0, "s", ok, "accelerometer", 3, 5, 0),
        (None, 0, "s", ok, "accelerometer", 3, 6, 0), ("ann", T0, "s", ok, "light", 3, 7, 0),
        ("ann", T0, "s", [0.0, None, 1.0], "gyroscope", 3, 8, 0), ("ann", T0, "s", None, "gyroscope", 3, 9, 0),
        ("ann", T0, "s", [float("-inf")], "light", 3, 10, 0), ("ann", T0, "s", [float("nan")], "light", 3, 11, 0)])
    judged = study.judge_readings(rows)
    assert {r.seq: r.reason for r in judged.where("reason is not null").collect()} == {
        4: "bad_clock", 5: "no_user", 6: "no_user", 7: "bad_length", 8: "not_finite", 9: "bad_length",
        10: "not_finite", 11: "not_finite"}
    once = study.clean_readings(judged)
    assert [(r.user_id, r.time_ms, r.seq) for r in once.collect()] == [("ann", T0, 3)]
    assert study.clean_readings(study.judge_readings(once)).collect() == once.collect()


def test_fusion_carries_matches_over_long_silences(spark):
    rows = readings_df(spark, [
        ("u", T0, "s", [7.0], "light", 1, 1, 0), ("u", T0, "s", [8.0], "light", 2, 2, 0),
        ("u", T0, "s", [1.0], "accelerometer", 1, 1, 0),
        ("u", T0 + 3_600_000, "s", [2.0], "accelerometer", 1, 2, 0),
        ("u", T0 - 1, "s", [3.0], "accelerometer", 1, 3, 0),
        ("u", T0, "other", [4.0], "accelerometer", 1, 4, 0),
        ("u", 5, "s", [9.0], "gyroscope", 1, 1, 0), ("u", 6, "s", [5.0], "accelerometer", 1, 5, 0)])
    got = {r.kafka_offset: (r.light, r.light_age_ms, r.gyroscope) for r in study.fuse_sensors(rows).collect()}
    assert got == {1: ([8.0], 0, None), 2: ([8.0], 3_600_000, None), 3: (None, None, None), 4: (None, None, None),
                   5: (None, None, None)}


def test_pseudonyms_are_keyed_digests_of_the_participant(spark):
    ids = spark.createDataFrame([(" Ann",), ("ann ",), ("bob",), (None,)], "user_id string")
    for secret in ("made up for this test", "x" * 100):
        got = [r.participant for r in study.pseudonymize(ids, secret).collect()]
        ann, bob = (hmac.new(secret.encode(), name, hashlib.sha256).hexdigest() for name in (b"ann", b"bob"))
        assert got == [ann, ann, bob, None]


def test_shared_tables_hold_no_user_id_and_still_join(spark, data_dir, tmp_path):
    folder = f"{data_dir}/odd"
    shared = jobs.share_study_data(spark, folder, "made up for this test", str(tmp_path))
    source = merged_readings(spark, folder)
    assert shared.columns == ["participant", *schemas.READING_COLUMNS[1:]]
    assert shared.count() == source.count()
    assert shared.select("participant").distinct().count() == \
        source.select(study.participant_id(F.col("user_id"))).distinct().count()
    labels = spark.read.parquet(str(tmp_path / "activity_labels"))
    assert "user_id" not in labels.columns
    known = source.select(study.participant_id(F.col("user_id")).alias("id"), "session_id").distinct()
    plain = spark.read.parquet(f"{folder}/activity_labels.parquet").withColumn("id", study.participant_id(F.col("user_id")))
    assert labels.join(shared.select("participant", "session_id").distinct(), ["participant", "session_id"]).count() == \
        plain.join(known, ["id", "session_id"]).count() > 0


def test_erasure_removes_the_participant_everywhere(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    user = reports.top_users_by_volume(spark, folder).where("rank = 1").first().user_id
    first = {r.table_name: (r.removed, r.kept) for r in
             jobs.erase_participant(spark, folder, f" {user.upper()} ", str(tmp_path / "a")).collect()}
    assert len(first) == 6 and first["accelerometer"][0] > 0
    for name, (removed, kept) in first.items():
        assert removed + kept == spark.read.parquet(f"{folder}/{name}.parquet").count()
    again = jobs.erase_participant(spark, str(tmp_path / "a/tables"), user, str(tmp_path / "b")).collect()
    assert all(r.removed == 0 and r.kept == first[r.table_name][1] for r in again)
    ids = spark.read.parquet(str(tmp_path / "a/outputs/user-ids"))
    assert ids.count() > 0 and ids.where(F.exists("ids", lambda i: study.is_participant(i, user))).isEmpty()
    assert os.path.isdir(tmp_path / "a/outputs/stats")
    assert ids.count() == service.first_seen_users(spark, str(tmp_path / "a/tables")).count()
