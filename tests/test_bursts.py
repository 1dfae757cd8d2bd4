from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from burstline.operators import bursts
from tests import brute
from tests.conftest import readings_df

BASE = 1704114309007
# A worked recording: (seq, user, offset ms, session), covering accumulation, a 4 ms step,
# a second user, a new session, 4,999 ms (continues) and 5,000 ms (resets).
RECORDING = [(1, "u1", 0, "s1"), (2, "u1", 20, "s1"), (3, "u1", 24, "s1"), (4, "u2", 500, "s9"), (5, "u1", 1024, "s2"),
      (6, "u1", 6023, "s2"), (7, "u1", 11023, "s2"), (8, "u1", 11523, "s2")]
RECORDING_EXPECTED = {1: (1, "01:05:09:007", "000.00", "21474836.00"), 2: (2, "01:05:09:027", "000.02", "100.00"),
               3: (3, "01:05:09:031", "000.02", "150.00"), 4: (1, "01:05:09:507", "000.00", "21474836.00"),
               5: (4, "01:05:10:031", "001.02", "003.92"), 6: (5, "01:05:15:030", "006.02", "000.83"),
               7: (0, "01:05:20:030", "000.00", "000.00"), 8: (1, "01:05:20:530", "000.50", "002.00")}


def recording_rows(device_time=True):
    return [(u, (BASE + o) if device_time else 0, s, [1.0], "accelerometer", BASE + o, q, 0)
            for q, u, o, s in RECORDING]


def test_worked_recording_text_records(spark):
    stats = bursts.recording_stats(readings_df(spark, recording_rows()))
    text = bursts.stats_report(stats.orderBy("seq"))
    got = {seq: tuple(r) for seq, r in zip([r.seq for r in stats.orderBy("seq").collect()],
                                           [(r["count"], r.clock, r.time_sum_sec, r.count_per_second)
                                            for r in text.collect()])}
    assert got == RECORDING_EXPECTED


def test_worked_recording_two_clocks_and_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        stats = bursts.recording_stats(readings_df(spark, recording_rows(device_time=False))).orderBy("seq")
        seqs = [r.seq for r in stats.collect()]
        text = bursts.stats_report(stats).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = dict(zip(seqs, [(r["count"], r.clock, r.time_sum_sec, r.count_per_second) for r in text]))
    assert got == {k: (v[0], "12:00:00:000", v[2], v[3]) for k, v in RECORDING_EXPECTED.items()}


def test_worked_recording_sessionize_and_latest(spark):
    df = readings_df(spark, recording_rows())
    ses = {r.seq: (r.gap_ms, r.is_reset, r.burst_no) for r in bursts.sessionize(df).collect()}
    assert ses[7] == (5000, True, 1)
    assert ses[6] == (4999, False, 0)
    assert ses[1] == (0, False, 0)
    latest = {r.user_id: (r.seq, r["count"], r.elapsed_cs) for r in
              bursts.latest_stats(bursts.annotate_bursts(df)).collect()}
    assert latest == {"u1": (8, 1, 50), "u2": (4, 1, 0)}


def test_null_keys_are_dropped(spark):
    rows = recording_rows() + [(None, BASE, "s", [1.0], "light", BASE + 3, 99, 0)]
    assert bursts.recording_stats(readings_df(spark, rows)).count() == len(RECORDING)


row_strategy = st.tuples(
    st.sampled_from(["a", "b", "B", "a "]),
    st.integers(min_value=0, max_value=40_000),
    st.integers(min_value=0, max_value=5),
    st.sampled_from(["accelerometer", "light"]),
    st.integers(min_value=0, max_value=1),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row_strategy, min_size=1, max_size=60), st.sampled_from([1, 7, 999, 2500, 5000]))
def test_bucketed_scan_matches_record_fold(spark, rows, bucket_ms):
    data = [(u, 7, "s", [0.5], sensor, arrival, seq, part) for u, arrival, seq, sensor, part in rows]
    # Copies of one record (same sensor, partition and offset) must be identical rows.
    seen = {}
    data = [seen.setdefault((r[4], r[7], r[6]), r) for r in data]
    expected = brute.fold_stats([dict(zip(["user_id", "time_ms", "session_id", "readings", "sensor",
                                           "arrival_ms", "seq", "kafka_partition"], r)) for r in data])
    got = bursts.annotate_bursts(readings_df(spark, data), bucket_ms=bucket_ms).collect()

    def key(r):
        return (r["user_id"], r["arrival_ms"], r["seq"], r["sensor"], r["kafka_partition"], r["count"],
                r["elapsed_cs"], r["gap_ms"], r["is_reset"], r["burst_no"])

    assert sorted(key(r) for r in got) == sorted(key(r) for r in expected)


def test_stats_as_of(spark):
    df = readings_df(spark, recording_rows())
    got = {r.user_id: (r.seq, r.idle_ms) for r in bursts.stats_as_of(bursts.annotate_bursts(df), BASE + 6500).collect()}
    assert got == {"u1": (6, 477), "u2": (4, 6000)}


def test_stats_do_not_depend_on_input_partitioning(spark, data_dir):
    from burstline.plans.common import merged_readings

    merged = merged_readings(spark, f"{data_dir}/sf0.001")
    results = []
    for parts in (1, 3, 11):
        stats = bursts.recording_stats(merged.repartition(parts))
        results.append(sorted(tuple(r) for r in stats.collect()))
    assert results[0] == results[1] == results[2]
