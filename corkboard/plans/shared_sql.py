"""SQL expressions and subqueries shared by multiple queries."""

from corkboard.schemas import JSON_FIELD_NAMES, PIN_FIELDS, RAW_PIN_SCHEMA

PIN_COLUMN_LIST = ", ".join(PIN_FIELDS)
IS_UUID_EXPR = (
    "coalesce(regexp_full_match(unique_id, "
    "'[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}'), false)"
)
OBJECT_KEY_EXPR = "pin_index || '_' || strftime(ingest_ts, '%Y-%m-%d') || '.json'"

_NUMBER_EXPR = """CASE WHEN right(follower_count, 1) IN ('k', 'M', 'B')
    THEN trim(replace(follower_count, right(follower_count, 1), ''), ' ')
    ELSE replace(follower_count, ' ', '') END"""
_MULTIPLIER_EXPR = """CASE right(follower_count, 1)
    WHEN 'k' THEN 1000 WHEN 'M' THEN 1000000 WHEN 'B' THEN 1000000000 ELSE 1 END"""
FOLLOWER_COUNT_EXPR = f"""TRY_CAST(
    TRY_CAST(regexp_extract({_NUMBER_EXPR}, '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS BIGINT)::HUGEINT
    * {_MULTIPLIER_EXPR} AS BIGINT)"""
EXACT_FOLLOWER_COUNT_EXPR = f"""TRY_CAST(trunc(
    TRY_CAST(regexp_extract({_NUMBER_EXPR}, '^([+-]?[0-9]+([.][0-9]{{0,9}})?)[0-9]*$', 1)
             AS DECIMAL(28, 9))
    * {_MULTIPLIER_EXPR}) AS BIGINT)"""
SAVE_LOCATION_EXPR = """CASE WHEN save_location LIKE 'Local save in%'
    THEN replace(save_location, 'Local save in ', '') END"""
IMAGE_SRC_EXPR = "CASE WHEN image_src LIKE 'https%' THEN image_src END"
TAG_LIST_EXPR = "CASE WHEN tag_list NOT LIKE 'N,o, ,T,a,g,s,%' THEN tag_list END"
MEDIA_TYPE_EXPR = "CASE WHEN is_image_or_video LIKE 'multi%' THEN 'multi-video' ELSE is_image_or_video END"


def stream_clean_sql(source: str) -> str:
    """Build a subquery that applies the four streaming cleaning rules to ``source``."""
    return f"""(SELECT * REPLACE (
        {FOLLOWER_COUNT_EXPR} AS follower_count, {SAVE_LOCATION_EXPR} AS save_location,
        downloaded <> 0 AS downloaded, TRY_CAST(pin_index AS INTEGER) AS pin_index
    ) FROM {source})"""


def batch_clean_sql(source: str) -> str:
    """Build a subquery that applies all eight cleaning rules to ``source``."""
    return f"""(SELECT * REPLACE (
        {IMAGE_SRC_EXPR} AS image_src, nullif({TAG_LIST_EXPR}, '') AS tag_list,
        nullif({MEDIA_TYPE_EXPR}, '') AS is_image_or_video, nullif(save_location, '') AS save_location,
        nullif(category, '') AS category, nullif(unique_id, '') AS unique_id,
        nullif(title, '') AS title, nullif(description, '') AS description
    ) FROM {stream_clean_sql(source)})"""


def filter_valid_keys_sql(source: str) -> str:
    """Build a subquery that filters ``source`` to rows with a valid UUID and lowercases the ID."""
    return f"(SELECT * REPLACE (lower(unique_id) AS unique_id) FROM {source} WHERE {IS_UUID_EXPR})"


def latest_per_key_sql(source: str, key: str, order_by: str) -> str:
    """Build a subquery that keeps the latest row of ``source`` per ``key``, ranked by ``order_by``."""
    return f"""(SELECT * FROM {source}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY ({order_by}) DESC) = 1)"""


def latest_clean_pins_sql(source: str, order_by: str) -> str:
    """Build a subquery that selects and cleans the latest row for each pin in ``source``."""
    return batch_clean_sql(
        latest_per_key_sql(filter_valid_keys_sql(source), "unique_id", order_by)
    )


def decode_pins_sql(source: str, json_expr: str) -> str:
    """Build a subquery that adds the pin fields parsed from ``json_expr`` to ``source``."""

    def extract_field_sql(field: str) -> str:
        json_path = f"'$.{JSON_FIELD_NAMES[field]}'"
        if RAW_PIN_SCHEMA[field] == "string":
            return f"doc ->> {json_path} AS {field}"
        return f"""CASE WHEN json_type(doc, {json_path}) IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> {json_path} AS {RAW_PIN_SCHEMA[field]}) END AS {field}"""

    return f"""(SELECT *, {", ".join(map(extract_field_sql, PIN_FIELDS))}, doc IS NULL AS is_corrupt,
        CASE WHEN doc IS NULL THEN {json_expr} END AS corrupt_record
        FROM (SELECT *, {_strict_json_sql(json_expr)} AS doc FROM {source}))"""


def explode_tags_sql(source: str) -> str:
    """Build a subquery that explodes each row of ``source`` by ``tag`` and drops duplicates."""
    return f"""(SELECT DISTINCT * EXCLUDE (piece), lower(trim(piece, ' ')) AS tag
        FROM (SELECT *, unnest(string_split(tag_list, ',')) AS piece FROM {source})
        WHERE trim(piece, ' ') <> '')"""


def _strict_json_sql(json_expr: str) -> str:
    """Build an expression that returns ``json_expr`` if it is a strict JSON object, else NULL.

    The extra checks are needed because DuckDB also accepts trailing commas and NaN.
    """
    without_strings = rf"""regexp_replace({json_expr}, '"([^"\\]|\\.)*"', '0', 'g')"""
    return rf"""CASE WHEN json_valid({json_expr}) AND regexp_matches({json_expr}, '^\s*[{{]')
        AND NOT regexp_matches({without_strings}, ',\s*[\]}}]|(?i:nan|inf)') THEN {json_expr} END"""


def _cast_field_sql(field: str) -> str:
    json_path = f"'$.{JSON_FIELD_NAMES[field]}'"
    sql_type = RAW_PIN_SCHEMA[field]
    type_expr = f"json_type(doc, {json_path})"
    value_expr = f"(doc ->> {json_path})"
    if sql_type == "string":
        return f"CASE WHEN {type_expr} = 'VARCHAR' THEN {value_expr} END AS {field}"
    return f"""CASE
        WHEN {type_expr} = 'BOOLEAN' THEN ({value_expr} = 'true')::{sql_type}
        WHEN regexp_full_match({value_expr}, '[+-]?[0-9]+')
          OR {type_expr} = 'DOUBLE' AND TRY_CAST({value_expr} AS DOUBLE) % 1 = 0
        THEN TRY_CAST({value_expr} AS {sql_type}) END AS {field}"""


_FIELD_FAILURE_EXPRS = ", ".join(
    f"if({field} IS NULL, '{name}', NULL)" for field, name in JSON_FIELD_NAMES.items()
)
VALIDATED_REQUESTS = f"""(
    SELECT *, len(failing) = 0 AS accepted,
           if(doc IS NULL, 'malformed', nullif(array_to_string(failing, ','), '')) AS errors
    FROM (SELECT *, list_sort(list_distinct([{_FIELD_FAILURE_EXPRS}])) AS failing
          FROM (SELECT *, {", ".join(map(_cast_field_sql, PIN_FIELDS))}
                FROM (SELECT *, {_strict_json_sql("body")} AS doc FROM pin_requests))))"""
ACCEPTED_REQUESTS = f"(SELECT * FROM {VALIDATED_REQUESTS} WHERE accepted)"
LANDED_REQUESTS = latest_per_key_sql(
    ACCEPTED_REQUESTS, "pin_index, received_ts::DATE", "received_ts, request_id"
)

DECODED_MESSAGES = decode_pins_sql("pin_messages", "decode(payload)")
LANDED_MESSAGES = latest_per_key_sql(
    f"(SELECT *, {OBJECT_KEY_EXPR} AS object_key FROM {DECODED_MESSAGES} WHERE pin_index IS NOT NULL)",
    "object_key",
    "ingest_ts, partition_no, log_offset",
)
DECODED_OBJECTS = decode_pins_sql(
    "(SELECT * FROM landed_objects WHERE object_key LIKE '%.json' AND object_key NOT LIKE '%/%')",
    "body",
)

CLEAN_RECORDS = batch_clean_sql("pin_records")
STREAM_CLEAN_RECORDS = stream_clean_sql("pin_records")
PIN_RECORDS = batch_clean_sql(
    filter_valid_keys_sql("(SELECT DISTINCT * FROM pin_records)")
)
CURRENT_PINS = latest_clean_pins_sql("pin_records", "ingest_ts, seq")

PIN_TAGS = explode_tags_sql("served_pins")
