"""Laws of the rankings: list order, repeats and nulls never matter; partitioning never matters."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pickwise.operators import picks
from pickwise.sources import pages as P

HEROES = ["axe", "bane", "lina", "puck", "zeus", "tiny"]


@settings(max_examples=6, deadline=None)
@given(st.lists(st.sampled_from(list("abcdefghijkl") + [None]), max_size=4),
       st.lists(st.sampled_from(list("abcdefghijkl")), max_size=3))
def test_winning_picks_ignore_order_and_repeats(spark_session_for_props, counter, combo):
    rows = spark_session_for_props["rows"]
    a = [tuple(r) for r in picks.winning_pick_counts(rows, counter, combo).orderBy("rank").collect()]
    b = [tuple(r) for r in picks.winning_pick_counts(rows.repartition(5), counter[::-1] * 2, combo[::-1])
         .orderBy("rank").collect()]
    assert a == b


def test_links_of_shared_pages_table(spark, data_root):
    pages = read_named_pages(spark, f"{data_root}/sf0.01")
    links = P.hero_links(pages, marker="/", skip=2, index_only=False)
    assert links.count() == 913


def read_named_pages(spark, folder):
    return spark.read.parquet(f"{folder}/pages.parquet").withColumn("http_status", F.lit(200))
