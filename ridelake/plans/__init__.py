"""End-to-end jobs: each reads its inputs, runs on Spark and writes or returns a table."""
