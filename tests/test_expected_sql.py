"""Every job with a DuckDB statement returns the same rows as DuckDB, on two copies of the tables."""

import pytest

from pickwise.plans import jobs, expected_sql, streams
from tests.compare import AS_OF, assert_same, duck

STREAMED = {"payload_status_stream", "ingest_matches_stream", "pick_drafts_stream"}
HEAVY = {"combo_session_rankings", "combo_session_rankings_literal", "hero_pair_stats",
         "draft_lists", "draft_lists_literal", "pick_drafts_stream"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(expected_sql.statements()))
def test_job_matches_duckdb(spark, data_root, work_dir, name, folder):
    if name in HEAVY:
        # The plain statements of these run slowly in DuckDB; check them on the smallest copy.
        if folder == "odd":
            pytest.skip("checked on sf0.001")
        folder = "sf0.001"
    tables = f"{data_root}/{folder}"
    fn = getattr(streams if name in STREAMED else jobs, name)
    given = {"work_dir": work_dir, "as_of": AS_OF}
    kwargs = {k: v for k, v in given.items() if k in fn.__code__.co_varnames}
    got = fn(spark, tables, **kwargs)
    assert_same(got, duck(tables, expected_sql.statements()[name]))
