"""DuckDB reference query for merging the feed into history."""

from txrisk.plans.inputs_sql import MERGED_HISTORY

MERGE_FEED_INTO_HISTORY = f"SELECT * FROM {MERGED_HISTORY}"
