"""Structured Streaming jobs: continuous feed upserts and the inbox watcher."""
