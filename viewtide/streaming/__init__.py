"""Incremental jobs that process the data received since their last run, then stop."""
