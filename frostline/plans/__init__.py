"""Scheduled jobs: full refreshes, incremental merges and the nightly chain."""
