"""Rankings of all states of the picks-tool sessions equal the plain join of states and matches."""

import datetime

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from pickwise.operators import  picks
from pickwise.plans import jobs
from pickwise.sources.tables import PICK_LOG


@pytest.fixture()
def tables(spark, spark_session_for_props, tmp_path):
    spark_session_for_props["rows"].write.parquet(str(tmp_path / "match_heroes.parquet"))
    tokens = ["+a", "-f", "b", "xnobody", "-l", "+F"]  # made-up lines
    lines = [(s, 10 * s + k, "picks", t, datetime.datetime(2025, 1, 1)) for s in (1, 2) for k, t in enumerate(tokens[::s])]
    spark.createDataFrame(lines, PICK_LOG).write.parquet(str(tmp_path / "pick_log.parquet"))
    return str(tmp_path)


def test_estimate_from_all_matches_is_exact(spark, tables):
    got = jobs.approx_pick_counts_by_draft(spark, tables, percent=100)
    want = jobs.combo_session_rankings(spark, tables)
    assert (sorted((r.allies, r.enemies, r.hero, r.wins_est) for r in got.collect())
            == sorted((r.allies, r.enemies, r.hero, r.wins) for r in want.collect()) != [])


def test_literal_rankings_equal_plain_join(spark, tables):
    """Unknown words become enemies that no match has."""
    lists = jobs.draft_lists_literal(spark, tables)
    want = picks.pick_counts_by_draft(spark.read.parquet(tables + "/match_heroes.parquet"), lists)
    got = jobs.combo_session_rankings_literal(spark, tables).collect()
    assert any("nobody" in r.enemies for r in got)
    assert sorted(map(tuple, got)) == sorted(map(tuple, want.collect()))
