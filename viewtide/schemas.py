"""Schemas of the inputs and main tables, as mappings from column name to Spark type.

Schemas are never inferred, so an empty directory reads as an empty table and a column missing
from a file reads as null.
"""

from collections.abc import Mapping

Columns = Mapping[str, str]

SNAPSHOT = {
    "stream_id": "string",
    "user_id": "string",
    "user_login": "string",
    "user_name": "string",
    "game_id": "string",
    "game_name": "string",
    "title": "string",
    "viewer_count": "bigint",
    "started_at": "string",
    "language": "string",
    "tags": "array<string>",
    "is_mature": "boolean",
    "timestamp": "timestamp",
    "landed_at": "timestamp",
}

ARCHIVED_SNAPSHOT = {
    "stream_id": "string",
    "user_name": "string",
    "user_id": "string",
    "game_name": "string",
    "game_id": "string",
    "viewer_count": "int",
    "title": "string",
    "language": "string",
    "started_at": "string",
    "tag_ids": "array<string>",
    "timestamp": "timestamp",
}

API_PAGE = {"poll_ts": "timestamp", "page_no": "int", "body": "string"}

API_RECORD = {
    "id": "string",
    "user_id": "string",
    "user_login": "string",
    "user_name": "string",
    "game_id": "string",
    "game_name": "string",
    "type": "string",
    "title": "string",
    "viewer_count": "bigint",
    "started_at": "string",
    "language": "string",
    "tags": "array<string>",
    "tag_ids": "array<string>",
    "is_mature": "boolean",
}

# Source page and poll row count, added on landing. Files from other writers lack both columns.
PROVENANCE = {"page_no": "int", "poll_rows": "bigint"}

LANDED = {
    **SNAPSHOT,
    "type": "string",
    "tag_ids": "array<string>",
    "other_fields": "map<string,string>",
    **PROVENANCE,
}

DASHBOARD_REQUEST = {
    "request_id": "bigint",
    "requested_at": "timestamp",
    "kind": "string",
    "term": "string",
}

CATALOG_GAME = {
    "game_id": "string",
    "game_name": "string",
    "genres": "array<string>",
    "released_on": "date",
}

POLLER_RUN = {"poll_ts": "timestamp", "finished_at": "timestamp", "status_code": "int"}

REFRESH_RUN = {"run_id": "bigint", "run_at": "timestamp", "succeeded": "boolean"}

BRONZE = {
    "stream_id": "string",
    "user_id": "string",
    "user_login": "string",
    "user_name": "string",
    "game_id": "string",
    "game_name": "string",
    "viewer_count": "bigint",
    "started_at": "string",
    "language": "string",
    "timestamp": "timestamp",
    "is_mature": "boolean",
}

SILVER = {
    "stream_id": "string",
    "timestamp": "timestamp",
    "viewer_count": "bigint",
    "user_name": "string",
    "user_id": "string",
    "game_name": "string",
    "game_id": "string",
    "language": "string",
    "started_at": "timestamp",
}

GOLD = {
    "timestamp": "timestamp",
    "game_id": "string",
    "game_name": "string",
    "total_streamers": "bigint",
    "total_viewer_count": "bigint",
}


def to_ddl(columns: Columns) -> str:
    """Format a column mapping as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
