"""DataFrame-to-DataFrame operators of the matchup and match pipelines."""
