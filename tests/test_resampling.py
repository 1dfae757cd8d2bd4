"""Even sampling and movement frequency against plain versions of both."""

import math
from collections import defaultdict

import numpy as np
import pytest

from burstline.operators import resampling
from burstline.plans import study
from tests.conftest import readings_df

T0 = 1_772_000_040_000  # a multiple of a minute


def plain_resample(rows, step):
    series = defaultdict(dict)
    for r in sorted(rows, key=lambda r: (r.arrival_ms, r.seq, r.kafka_partition)):
        usable = r.user_id is not None and r.time_ms >= 10 ** 12 and r.readings is not None and len(r.readings) == 3
        if usable and r.sensor != "light" and all(v is not None and math.isfinite(v) for v in r.readings):
            series[r.user_id, r.session_id, r.sensor].setdefault(r.time_ms, r.readings)
    out = {}
    for key, samples in series.items():
        times = sorted(samples)
        for t in times:
            if t % step == 0:
                out[*key, t] = tuple(samples[t])
        for a, b in zip(times, times[1:]):
            if b - a < 5000:
                for t in range((a // step + 1) * step, b, step):
                    out[*key, t] = tuple(x + (y - x) * (t - a) / (b - a) for x, y in zip(samples[a], samples[b]))
    return out


@pytest.mark.parametrize("scale,step", [("odd", 50), ("sf0.01", 50), ("odd", 7)])
def test_resampled_readings_equal_a_plain_version(spark, data_dir, tmp_path, scale, step):
    folder = f"{data_dir}/{scale}"
    got = study.resample_recordings(spark, folder, step, str(tmp_path / "out")).collect()
    expected = plain_resample(study.merged_readings(spark, folder).collect(), step)
    assert len(got) == len(expected) > 0
    for r in got:
        assert (r.x, r.y, r.z) == pytest.approx(expected[r.user_id, r.session_id, r.sensor, r.time_ms], abs=1e-9)


def test_lines_cross_bucket_borders_but_not_silences(spark):
    def row(t, x, seq=0):
        return ("u", t, "", [x, 0.0, 0.0], "gyroscope", T0, seq, 0)

    rows = [row(T0 - 4000, 0.0), row(T0 + 999, 4999.0), row(T0 + 5999, 1.0), row(T0 + 5999, 9.0, seq=1)]
    got = {r.time_ms: r.x for r in resampling.resample(readings_df(spark, rows), 1000).collect()}
    assert got == {T0 + 1000 * k: pytest.approx(4000.0 + 1000 * k) for k in range(-4, 1)}
    assert resampling.resample(readings_df(spark, [])).collect() == []


def test_frequency_of_made_up_steps_in_any_direction(spark):
    def walk(user, hz, axes, samples=200):
        swing = [10 + math.sin(2 * math.pi * hz * n / 20) for n in range(samples)]
        return [(user, T0 + 50 * n, "s", [float(s * a) for a in axes], "accelerometer", T0, n, 0) for n, s in enumerate(swing)]

    rows = (walk("along", 1.8, (1, 0, 0)) + walk("turned", 1.8, (0.6, 0, -0.8)) + walk("cut", 1.8, (1, 0, 0), 199)
            + walk("fast", 7.0, (1, 0, 0)) + [("still", T0 + 50 * n, "s", [0.0, 0.0, 9.5], "accelerometer", T0, n, 0) for n in range(200)])
    got = {r.user_id: r for r in resampling.movement_frequency(resampling.resample(readings_df(spark, rows))).collect()}
    assert set(got) == {"along", "turned", "fast", "still"}
    assert got["along"].frequency_hz == got["turned"].frequency_hz == 1.8
    assert got["along"].share == pytest.approx(1.0, abs=1e-6) and got["turned"].share == pytest.approx(1.0, abs=1e-6)
    assert got["fast"].share < 0.01 and got["still"].frequency_hz is None and got["still"].share is None


def test_frequencies_equal_a_plain_transform(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    windows = defaultdict(dict)
    for (user, session, sensor, t), value in plain_resample(study.merged_readings(spark, folder, ("accelerometer",)).collect(), 50).items():
        windows[user, session, t - t % 10_000][t] = math.sqrt(sum(v * v for v in value))
    angles = np.exp(-2j * np.pi * np.outer(np.arange(1, 101), np.arange(200)) / 200)
    expected = {}
    for key, samples in windows.items():
        if len(samples) == 200:
            m = np.array([samples[t] for t in sorted(samples)])
            power = np.abs(angles @ (m - m.mean())) ** 2
            best = 5 + int(power[4:50].argmax())
            expected[key] = (best / 10, power[best - 1] / power.sum())
    got = {(r.user_id, r.session_id, r.window_start_ms): (r.frequency_hz, r.share) for r in study.movement_frequency(spark, folder).collect()}
    assert got.keys() == expected.keys() and expected
    assert all(got[k] == pytest.approx(expected[k], abs=1e-6) for k in expected)
