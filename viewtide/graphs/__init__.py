"""Graph algorithms on edge tables with `source`, `target` and optional `weight` columns."""
