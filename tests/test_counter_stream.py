"""Counter-tool sessions kept as streaming state."""

import datetime as dt
from pickwise.plans import jobs, streams
from tests.compare import assert_same, spark_rows

CATALOG = [(h,) for h in "abcdefg"]
AT = dt.datetime(2026, 1, 1)


def test_stream_equals_the_batch_job(spark, data_root, work_dir):
    got = streams.top_counters_stream(spark, f"{data_root}/odd", work_dir=work_dir)
    assert_same(got, spark_rows(jobs.top_counters_by_event(spark, f"{data_root}/odd").select(got.columns)))
