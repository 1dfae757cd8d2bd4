"""Runs that continue from stored state give what one run over everything gives."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from burstline.operators import bursts
from burstline.plans import daily, service
from tests.conftest import readings_df
from tests.test_bursts import row_strategy

BURSTS = ["user_id", "seq", "sensor", "gap_ms", "is_reset", "is_burst_start", "burst_no", "count", "elapsed_cs", "inc_cs", "rate"]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row_strategy, min_size=1, max_size=50), st.integers(0, 40_000))
def test_scan_from_state_equals_scan_of_everything(spark, rows, cut):
    distinct = {(r[3], r[4], r[2], r[1]): (r[0], 7, "s", [0.5], r[3], r[1], r[2], r[4]) for r in rows}
    frame = readings_df(spark, list(distinct.values()))
    whole = bursts.annotate_bursts(frame)
    early = bursts.annotate_bursts(frame.where(f"arrival_ms < {cut}"))
    late = bursts.annotate_bursts(frame.where(f"arrival_ms >= {cut}"), state=bursts.burst_state(early))
    assert Counter(map(tuple, early.union(late).select(BURSTS).collect())) == Counter(map(tuple, whole.select(BURSTS).collect()))


def rows_of(df):
    return Counter(tuple(map(str, r)) for r in df.collect())


def test_days_in_turn_equal_one_full_run(spark, data_dir, tmp_path):
    folder, root = f"{data_dir}/sf0.001", str(tmp_path / "daily")
    found = daily.daily_service_run(spark, folder, root)
    service.backfill_all_outputs(spark, folder, str(tmp_path / "full"))

    def outputs():
        return {name: rows_of(spark.read.parquet(f"{root}/{name}").drop("day")) for name in service.OUTPUT_NAMES}

    full = {name: rows_of(spark.read.parquet(f"{tmp_path}/full/{name}")) for name in service.OUTPUT_NAMES}
    assert outputs() == full
    got = {(r.day, r.user_id): (r.records, r.is_new, r["count"], r.elapsed_cs, r.last_arrival_ms) for r in found.collect()}
    want, seen = {}, set()
    stats = service.recording_stats(spark, folder).orderBy("arrival_ms", "seq", "sensor", "count").collect()
    for r in stats:
        day = (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=r.arrival_ms)).date()
        records, is_new = want.get((day, r.user_id), (0, r.user_id not in seen))[:2]
        seen.add(r.user_id)
        want[day, r.user_id] = (records + 1, is_new, r["count"], r.elapsed_cs, r.arrival_ms)
    assert got == want and len({day for day, _ in got}) > 5

    last = max(day for day, _ in got)
    state = rows_of(spark.read.parquet(f"{root}/state/day={last}"))
    daily.run_day(daily.day_readings(spark, folder, last), root, last)
    assert outputs() == full and rows_of(spark.read.parquet(f"{root}/state/day={last}")) == state


def test_each_day_is_stored_apart(spark, tmp_path):
    day = 86_400_000
    rows = [("a", 1, "s", [1.0], "light", arrival, seq, 0) for seq, arrival in enumerate([0, day - 1, day, -1, 3 * day, 3 * day])]
    days = daily.sort_into_days(readings_df(spark, [*rows, (None, *rows[0][1:])]), f"{tmp_path}/arrived")
    assert days == [dt.date(1969, 12, 31), dt.date(1970, 1, 1), dt.date(1970, 1, 2), dt.date(1970, 1, 4)]
    stored = [spark.read.parquet(f"{tmp_path}/arrived/day={d}").orderBy("arrival_ms", "seq").collect() for d in days]
    assert [[r.arrival_ms for r in some] for some in stored] == [[-1], [0, 0, day - 1], [day], [3 * day, 3 * day]]
