"""Physical plan shapes: no shuffle or Python where none is needed, pruned scans, partial aggregation."""

import re

from burstline.operators import bursts
from burstline.plans.common import merged_readings


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_stats_scan_is_pruned_and_shuffles_rows_once(spark, data_dir):
    plan = _plan(bursts.recording_stats(merged_readings(spark, f"{data_dir}/sf0.001")))
    schemas_read = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas_read and all("readings" not in s for s in schemas_read)
    assert "PushedFilters: [IsNotNull(user_id)]" in plan
    wide = [line for line in plan.splitlines() if "Exchange hashpartitioning(user_id" in line and "_bucket" in line]
    assert 1 <= len(wide) <= 2  # the rows, and a narrow copy of the order columns for the summaries
    assert not re.search(r"ArrowEvalPython|FlatMapGroupsInPandas", plan)
