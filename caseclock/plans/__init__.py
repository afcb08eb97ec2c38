"""Named jobs: each takes (spark, folder) and returns the DataFrame it computes."""
