import os
import tempfile

import pytest

from pickwise.session import build_session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="pickwise-tests-")
    s = build_session("local[*]", app_name="pickwise-tests", shuffle_partitions=8, checkpoint_dir=work,
                      extra_conf={"spark.driver.memory": "8g"})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture()
def work_dir(tmp_path):
    return str(tmp_path)


@pytest.fixture(scope="session")
def spark_session_for_props(spark):
    from pickwise.sources.tables import MATCH_HEROES, MATCHUP_SCORES
    m = spark.createDataFrame([("axe", 2.5, "lina"), ("axe", -1.0, "puck"), ("bane", 0.5, "lina"),
                               ("bane", 1.0, "puck"), ("lina", 4.0, "puck"), ("puck", -4.0, "lina"),
                               ("zeus", -0.25, "lina"), ("tiny", 9.0, "axe"), ("axe", 0.3, "tiny")], MATCHUP_SCORES)
    games = [(1, True, "abcde", "fghij"), (2, True, "fbckl", "aghij"),
             (3, False, "abcde", "fghkl"), (4, False, "ghijk", "abcdl")]
    rows = [(g, w, h, True) for g, w, r, _ in games for h in r] + \
           [(g, w, h, False) for g, w, _, d in games for h in d]
    return {"matchups": m, "rows": spark.createDataFrame(rows, MATCH_HEROES)}
