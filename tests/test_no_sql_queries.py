"""Queries whose result no SQL states: held-out accuracy, exact bounds and round trips."""

import math
from collections import Counter
from burstline.plans import reports
from burstline.plans.common import merged_readings


def test_sample_is_bernoulli_subset(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    f = 0.2
    sample = reports.reading_sample(spark, folder, f)
    totals = Counter(r.sensor for r in merged_readings(spark, folder).select("sensor").collect())
    kept = Counter(r.sensor for r in sample.select("sensor").collect())
    for sensor, n in totals.items():
        assert abs(kept[sensor] - f * n) <= 4 * math.sqrt(n * f * (1 - f))
    assert sample.exceptAll(merged_readings(spark, folder)).count() == 0
