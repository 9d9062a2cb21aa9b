"""Resolve cursor pagination in stored API pages and flatten their records.

Each poll returns numbered JSON pages, `{"data": [...], "pagination": {"cursor": "..."}}`.
Its page chain starts at page 1 and continues while pages have both records and a cursor.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    create_map,
    explode,
    from_json,
    get,
    inline,
    isnull,
    lit,
    lower,
    map_entries,
    map_filter,
    posexplode_outer,
    schema_of_variant,
    substring,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from viewtide import schemas
from viewtide.operators.skew import salted_join
from viewtide.sources.storage import checkpointed

PAGE_KEY = ["poll_ts", "page_no"]

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
_JSON_TYPE_BY_FIRST_CHARACTER = {
    '"': "string",
    "[": "array",
    "{": "object",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def with_links(pages: DataFrame) -> DataFrame:
    """Add each page's `records` count (null if unparseable) and its pagination status, `link`.

    `link` is 'more' if the chain continues after the page, 'last' if it ends with the page, 'empty'
    if it ends before the page and 'broken' if the page is malformed, failing any poll that reaches it.
    """
    page = col("page")
    record_count = when(page.isNotNull(), coalesce(array_size(page["data"]), lit(0)))
    link_status = (
        when(record_count == 0, "empty")
        .when(page["pagination"].isNull(), "broken")
        .when(page["pagination"]["cursor"] != "", "more")
        .otherwise("last")
    )
    parsed_pages = _with_parsed_page(pages, "struct<id: string>")
    return parsed_pages.select(
        *pages.columns, record_count.alias("records"), link_status.alias("link")
    )


def page_links(pages: DataFrame) -> DataFrame:
    """Checkpoint deduplicated page metadata, so resolving chains does not shuffle page bodies."""
    return checkpointed(
        with_links(pages).select(*PAGE_KEY, "records", "link").distinct()
    )


def resolve_page_chains(links: DataFrame) -> DataFrame:
    """Determine each poll's pagination state from its deduplicated page links.

    `state` is 'complete' if the chain ends normally, 'failed' if it reaches a broken page and
    'pending' if it reaches a missing page. Complete polls also get `pages` and `records` counts.
    No sort is needed: the chain stops at the lowest page whose link is not 'more', and has no gaps
    if the page count up to that point equals that page's number.
    """
    is_valid_page_no = col("page_no") >= 1
    stop_page_no = F.min(
        when(is_valid_page_no & (col("link") != "more"), col("page_no"))
    )
    stop_pages = links.groupBy("poll_ts").agg(stop_page_no.alias("stop"))
    is_in_range = is_valid_page_no & (col("page_no") <= col("stop"))
    chain_stats = (
        salted_join(links, stop_pages, "poll_ts", spread_by="page_no")
        .groupBy("poll_ts", "stop")
        .agg(
            count_if(is_in_range).alias("reached"),
            count_if(is_in_range & (col("link") == "broken")).alias("broken"),
            count_if(is_in_range & (col("records") > 0)).alias("pages"),
            F.sum(when(is_in_range, col("records"))).alias("records"),
        )
    )
    state = (
        when(~col("reached").eqNullSafe(col("stop")), "pending")
        .when(col("broken") > 0, "failed")
        .otherwise("complete")
    )
    count_cols = (
        when(state == "complete", col(name)).alias(name)
        for name in ("pages", "records")
    )
    return chain_stats.select("poll_ts", state.alias("state"), *count_cols)


def classify_pages(pages: DataFrame) -> DataFrame:
    """Classify each distinct page as 'used', 'ignored' or, if its poll is incomplete, 'failed'."""
    links = page_links(pages)
    page_status = (
        when(col("state") != "complete", "failed")
        .when(_is_in_page_chain(), "used")
        .otherwise("ignored")
    )
    links_with_state = links.join(resolve_page_chains(links).drop("records"), "poll_ts")
    return links_with_state.select(*PAGE_KEY, page_status.alias("verdict"), "records")


def join_snapshot_pages(pages: DataFrame, resolved_polls: DataFrame) -> DataFrame:
    """Join each resolved poll to the pages in its snapshot, deduplicated by page key."""
    snapshot_pages = (
        pages.select(*schemas.API_PAGE)
        .join(resolved_polls, "poll_ts")
        .where(_is_in_page_chain())
    )
    return snapshot_pages.drop("pages").dropDuplicates(PAGE_KEY)


def flatten_pages(
    pages: DataFrame, fields: schemas.Columns = schemas.API_RECORD
) -> DataFrame:
    """Explode the bodies of deduplicated pages into one row per record, numbered in `record_no`.

    `fields` become columns, null where missing or not castable. Undeclared fields and values that
    do not match their declared type are kept as strings in the `other_fields` map, so schema drift
    loses no data. Only that map requires parsing the page a second time.
    """
    record = col("record")
    typed_record = get("typed.data", col("index"))
    declared_types = _literal_map(fields)

    def is_schema_mismatch(name: Column, raw_value: Column) -> Column:
        actual_type = lower(schema_of_variant(typed_record[name]))
        is_untyped_array = (actual_type == "array<void>") & declared_types[
            name
        ].startswith("array")
        type_matches = coalesce(
            (actual_type == declared_types[name]) | is_untyped_array, lit(False)
        )
        return declared_types[name].isNull() | (raw_value.isNotNull() & ~type_matches)

    typed_pages = _with_parsed_page(pages, "map<string, variant>").withColumnRenamed(
        "page", "typed"
    )
    return _explode_records(typed_pages, "map<string, string>").select(
        *pages.drop("body").columns,
        (col("index") + 1).alias("record_no"),
        *(
            _parse_as_type(record[name], data_type).alias(name)
            for name, data_type in fields.items()
        ),
        map_filter(record, is_schema_mismatch).alias("other_fields"),
    )


def to_snapshot_rows(records: DataFrame) -> DataFrame:
    """Convert flattened records to snapshot rows, using the poll time as `timestamp`."""
    renamed = records.withColumnsRenamed({"id": "stream_id", "poll_ts": "timestamp"})
    return renamed.drop("record_no")


def profile_fields(pages: DataFrame) -> DataFrame:
    """Count records in deduplicated pages by field name and JSON type, with first and last poll."""
    records = _explode_records(pages, "map<string, variant>")
    fields = records.select("poll_ts", explode("record").alias("field_name", "value"))
    type_lookup = _literal_map(_JSON_TYPE_BY_FIRST_CHARACTER)
    json_type = coalesce(type_lookup[substring(to_json("value"), 1, 1)], lit("number"))
    return fields.groupBy("field_name", json_type.alias("json_type")).agg(
        count("*").alias("records"),
        F.min("poll_ts").alias("first_poll"),
        F.max("poll_ts").alias("last_poll"),
    )


def find_undeclared_values(landed_df: DataFrame) -> DataFrame:
    """Return, as strings, the non-null landed values that do not fit the snapshot schema."""
    other_fields = col("other_fields")
    extra_fields = create_map(lit("type"), "type", lit("tag_ids"), to_json("tag_ids"))
    valid_extra_fields = map_filter(
        extra_fields, lambda name, _: other_fields[name].isNull()
    )
    entries = concat(
        map_entries(valid_extra_fields), coalesce(map_entries(other_fields), array())
    )
    stream_id = when(other_fields["id"].isNull(), col("stream_id"))
    values = landed_df.select("timestamp", stream_id, inline(entries))
    return values.toDF("timestamp", "stream_id", "field_name", "value").dropna(
        subset="value"
    )


def _literal_map(entries: Mapping[str, str]) -> Column:
    return create_map(*(lit(text) for entry in entries.items() for text in entry))


def _is_in_page_chain() -> Column:
    return col("page_no").between(1, col("pages"))


def _parse_as_type(raw_value: Column, data_type: str) -> Column:
    is_nested = data_type.startswith(("array", "map", "struct"))
    return (
        from_json(raw_value, data_type) if is_nested else raw_value.try_cast(data_type)
    )


def _explode_records(pages: DataFrame, record_type: str) -> DataFrame:
    # An inner explode would make Spark add a filter for empty pages, which parses each body again.
    elements = posexplode_outer("page.data").alias("index", "record")
    return (
        _with_parsed_page(pages, record_type)
        .select("*", elements)
        .dropna(subset="index")
    )


def _with_parsed_page(pages: DataFrame, record_type: str) -> DataFrame:
    """Parse the body into a `page` struct, which is null unless the body is exactly one JSON object.

    Spark's parsers ignore trailing content after the first value, so the body is wrapped in an
    array, where such content is an error. Sentinels containing the body's hash are placed on both
    sides to detect a body that closes the array early. `from_json` is fast but cannot distinguish
    malformed JSON from a type mismatch, so the few bodies it rejects fall back to variant parsing.
    """
    page_fields = (
        f"data: array<{record_type}>, pagination: struct<cursor: string>, seal: string"
    )
    array_schema = f"array<struct<{page_fields}>>"
    body_hash = xxhash64("body").cast("string")
    sentinel = concat(lit('{"seal": "'), body_hash, lit('"}'))
    wrapped_json = concat(
        lit('{"bodies": ['), concat_ws(",", sentinel, "body", sentinel), lit("]}")
    )
    start_hash, end_hash = (get("parsed", index)["seal"] for index in (0, 2))
    has_valid_sentinels = (
        (array_size("parsed") == 3)
        & (start_hash == body_hash)
        & (end_hash == body_hash)
    )
    strict_parse = from_json(
        wrapped_json, f"bodies {array_schema}, misfit string", _STRICT_JSON_OPTIONS
    )
    fallback_parse = try_variant_get(
        try_parse_json(wrapped_json), "$.bodies", array_schema
    )
    parsed_bodies = when(isnull("parsed.misfit"), col("parsed.bodies")).otherwise(
        fallback_parse
    )
    return (
        pages.withColumn("parsed", strict_parse)
        .withColumn("parsed", parsed_bodies)
        .withColumn("page", when(has_valid_sentinels, get("parsed", 1)))
        .drop("parsed")
    )
