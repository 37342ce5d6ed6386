"""Reference SQL (DuckDB dialect) stating what the streaming feed upserts leave in the table."""

from ridelake.plans.feeds_sql import stream_upsert_sql

ARRIVAL_STREAM_UPSERT = stream_upsert_sql("arrivals")
BOARDING_STREAM_UPSERT = stream_upsert_sql("boardings")
RUNTIME_STREAM_UPSERT = stream_upsert_sql("runtimes")
