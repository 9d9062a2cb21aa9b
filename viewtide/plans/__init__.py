"""Multi-step jobs that a scheduler or application runs with its own storage paths."""
