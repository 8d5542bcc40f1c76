"""Fixed reference time for the built-in queries."""

from datetime import datetime, timezone

# Snapshot time of the bar tables and stored indicators. The queries use it instead of the wall
# clock so that results are reproducible; the jobs themselves accept any timestamp.
SNAPSHOT_TIME = datetime(2025, 2, 27, 15, 30, tzinfo=timezone.utc)
