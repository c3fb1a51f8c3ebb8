"""pickwise: hero-matchup and match-result analytics for a five-versus-five game, on Spark.

Two pipelines feed the draft tools:

* crawled statistics-site pages -> hero catalog and advantage rows -> the stored
  matchup table (upsert, last write wins) -> counter picks ranked by summed advantage;
* landed match-detail responses -> validation -> one row per hero -> the stored
  match table (insert only new keys) -> winning-pick counts for counter/combo lists.

Typed lines of the two draft tools become enemy and ally lists, which parameterise
both rankings for a single draft or for a whole table of drafts at once.

Every operator is a function from DataFrames to a DataFrame; jobs in
:mod:`pickwise.plans` wire them to the stored tables.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "session"]
