"""Shared SQL fragments for the DuckDB reference queries that tests compare Spark results against.

The `*_sql` modules express each result in straightforward SQL, using plain windows and joins with
no tuning for scale. They expect each stored table to be registered as a view of the same name.
"""

from __future__ import annotations

REPORT_MS = 1709251200000


def parse_timestamp_ms(column: str) -> str:
    """Return SQL that parses a strict `yyyy-MM-dd HH:mm:ss` string to epoch milliseconds."""
    return (
        rf"CASE WHEN regexp_full_match({column}, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d') "
        f"THEN epoch_ms(try_strptime({column}, '%Y-%m-%d %H:%M:%S')) END"
    )


def parse_birth_date(column: str) -> str:
    """Return SQL that parses a strict `yyyy-MM-dd` string to a date."""
    return (
        rf"CASE WHEN regexp_full_match({column}, '\d{{4}}-\d\d-\d\d') "
        f"THEN try_strptime({column}, '%Y-%m-%d')::DATE END"
    )


def parse_id(column: str) -> str:
    """Return SQL that parses a string of 1 to 18 digits to a BIGINT ID."""
    return f"try_cast(regexp_extract({column}, '^[0-9]{{1,18}}$') AS BIGINT)"


def date_from_ms(timestamp_ms: str) -> str:
    """Return SQL that converts epoch milliseconds to a date."""
    return f"epoch_ms({timestamp_ms})::DATE"


def window_bounds(timestamp_ms: str, size_ms: int) -> str:
    """Return SQL for the start (`stt`) and end (`edt`) of a timestamp's tumbling window."""
    return ", ".join(
        f"strftime(epoch_ms({timestamp_ms} // {size_ms} * {size_ms} + {offset_ms}), '%Y-%m-%d %H:%M:%S') AS {name}"
        for name, offset_ms in (("stt", 0), ("edt", size_ms))
    )


def total(expr: str) -> str:
    """Return SQL for an integer sum that defaults to 0 instead of null."""
    return f"coalesce(sum({expr}), 0)::BIGINT"


def money_total(expr: str) -> str:
    """Return SQL for a decimal sum of monetary amounts that defaults to 0 instead of null."""
    return f"coalesce(sum({expr}), 0)::DECIMAL(38,2)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return SQL for a division that yields null when the denominator is 0."""
    return f"({numerator})::DOUBLE / nullif({denominator}, 0)::DOUBLE"


def json_integer(doc: str, path: str) -> str:
    """Return SQL that extracts a quoted or unquoted integer from a JSON document."""
    return f"try_cast(regexp_extract({doc} ->> '{path}', '^-?[0-9]+$') AS BIGINT)"


def json_text(doc: str, path: str) -> str:
    """Return SQL that extracts a scalar from a JSON document as a string."""
    is_scalar = f"json_type({doc}, '{path}') NOT IN ('OBJECT', 'ARRAY')"
    return f"CASE WHEN {is_scalar} THEN ({doc} ->> '{path}') END"


def json_columns(
    doc: str, integers: str = "", decimals: str = "", texts: str = ""
) -> str:
    """Return SQL that extracts JSON fields as typed columns, given space-separated keys by type."""
    return ", ".join(
        [f"{json_integer(doc, f'$.{key}')} AS {key}" for key in integers.split()]
        + [
            f"try_cast({doc} ->> '$.{key}' AS DECIMAL(20,2)) AS {key}"
            for key in decimals.split()
        ]
        + [f"{json_text(doc, f'$.{key}')} AS {key}" for key in texts.split()]
    )


def _parse_json_messages(table: str) -> str:
    return f"""
        SELECT *, CASE WHEN json_valid(message) THEN
                    CASE WHEN json_type(message) = 'OBJECT' THEN message::JSON END END AS doc
        FROM {table}"""


def segmentation_ctes(texts: str) -> str:
    """Return recursive CTEs that tokenize a one-column query to `words(text, run_no, pos, word)`."""
    return rf"""
    texts(text) AS (SELECT DISTINCT * FROM ({texts})),
    runs AS (
        SELECT text, unnest(found) AS run, generate_subscripts(found, 1) AS run_no
        FROM (SELECT text, regexp_extract_all(
                regexp_replace(lower(text), '\p{{Han}}+', ' \0 ', 'g'),
                '\p{{Han}}+|[\p{{L}}\p{{N}}]+') AS found FROM texts)),
    positions AS (
        SELECT run, unnest(range(1, length(run) + 1)) AS pos
        FROM (SELECT DISTINCT run FROM runs WHERE regexp_matches(run, '^\p{{Han}}'))),
    spans AS (
        SELECT run, pos, coalesce(max(length(word)), 1) AS span
        FROM (SELECT *, unnest((SELECT list_append(list(DISTINCT length(word)), 1) FROM word_dict))
                AS n FROM positions)
        LEFT JOIN word_dict ON word = substr(run, pos, n) AND word <> ''
        GROUP BY run, pos),
    cuts AS (
        SELECT * FROM spans WHERE pos = 1
        UNION ALL
        SELECT s.* FROM cuts c JOIN spans s ON s.run = c.run AND s.pos = c.pos + c.span),
    words AS (
        SELECT text, run_no, pos, coalesce(substr(run, pos, span), run) AS word
        FROM runs LEFT JOIN cuts USING (run))"""


VIEWS_CTE = f"""
    views AS (
        SELECT seq, ts, {date_from_ms("ts")} AS dt, common.*, page.*, displays,
               coalesce(page.last_page_id, '') = '' AS is_entry
        FROM page_log WHERE common.mid IS NOT NULL AND ts IS NOT NULL)"""

SEARCHES_CTE = """
    searches AS (
        SELECT seq, ts, common.mid, page.item AS text
        FROM page_log WHERE page.page_id = 'good_list' AND page.item IS NOT NULL)"""

DISPLAYS_CTE = """
    displays AS (
        SELECT seq, slot::INT AS slot, shown.*, ts, page.page_id, common.*
        FROM (SELECT *, unnest(displays) AS shown, generate_subscripts(displays, 1) AS slot
              FROM page_log))"""

TIMED_ORDERS_CTE = f"""
    timed_orders AS (
        SELECT *, {date_from_ms("ts")} AS dt
        FROM (SELECT DISTINCT *, {parse_timestamp_ms("create_time")} AS ts FROM order_info)
        WHERE ts IS NOT NULL)"""

TIMED_PAYMENTS_CTE = f"""
    timed_payments AS (
        SELECT * FROM (SELECT *, {parse_timestamp_ms("create_time")} AS ts FROM payment_info)
        WHERE ts IS NOT NULL)"""

LOGS_CTES = f"""
    judged_logs AS (
        SELECT *, CASE
            WHEN doc IS NULL THEN 'malformed'
            WHEN json_type(doc, '$.common.mid') IS DISTINCT FROM 'VARCHAR' THEN 'no_device'
            WHEN {json_integer("doc", "$.ts")} IS NULL THEN 'no_time'
            ELSE 'ok' END AS verdict
        FROM ({_parse_json_messages("ods_log")})),
    logs AS (
        SELECT seq, received_at, doc, {json_columns("doc", integers="ts")},
               {json_columns("(doc -> '$.common')", texts="mid uid vc ch ar is_new")},
               {json_columns("(doc -> '$.page')", texts="page_id last_page_id item")},
               {json_integer("doc", "$.page.during_time")} AS during_time,
               coalesce(json_type(doc, '$.start') = 'OBJECT', false) AS has_start,
               coalesce(json_type(doc, '$.page') = 'OBJECT', false) AS has_page,
               coalesce(json_array_length(doc, '$.displays'), 0)::INT AS display_ct
        FROM judged_logs WHERE verdict = 'ok')"""

CHANGES_CTES = f"""
    envelopes AS (
        SELECT seq, received_at, doc, (doc ->> '$.table') AS source_table,
               (doc ->> '$.type') AS type, replace(type, 'bootstrap-', '') AS operate_type,
               (doc -> '$.data') AS data, contains(type, 'insert') OR type = 'update' AS is_upsert,
               (doc ->> '$.database') IS NOT NULL AND source_table IS NOT NULL
                   AND type IS NOT NULL AND (doc ->> '$.data') IS NOT NULL AS is_complete,
               coalesce(json_type(data) = 'OBJECT' AND len(json_keys(data)) > 0, false) AS has_data
        FROM ({_parse_json_messages("ods_db")})),
    changes AS (SELECT * FROM envelopes WHERE is_complete AND has_data)"""
