"""Raw app logs: validation, parsing and splitting into start, page and display records."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import documents, spelling, times

OK = "ok"


def judge_logs(messages: DataFrame) -> DataFrame:
    """Validate messages, adding `verdict` and, if 'ok', the parsed `doc`, device id `mid` and `ts`.

    `kind` is 'start' or 'page' for valid messages of those types, and 'other' otherwise. Filter on
    `kind` rather than `doc`, which is only computed where it is referenced.
    """
    wrapped_doc = F.col("doc")
    has_device = (
        F.schema_of_variant(documents.value(wrapped_doc, "$[0].common.mid")) == "STRING"
    )
    ts_type = F.schema_of_variant(documents.value(wrapped_doc, "$[0].ts"))
    ts = documents.get_integer(wrapped_doc, "$[0].ts")
    has_timestamp = (ts_type == "BIGINT") | ((ts_type == "STRING") & (ts >= 0))
    verdict = (
        F.when(wrapped_doc.isNull(), "malformed")
        .when(~has_device.eqNullSafe(True), "no_device")
        .when(~has_timestamp.eqNullSafe(True), "no_time")
        .otherwise(OK)
    )
    is_valid = F.col("verdict") == OK
    kind = (
        F.when(is_valid & is_start(wrapped_doc, "$[0]"), "start")
        .when(is_valid & is_page(wrapped_doc, "$[0]"), "page")
        .otherwise("other")
    )
    return (
        documents.with_parsed_json(messages, enclosed=True)
        .withColumn("verdict", documents.evaluate_once(verdict))
        .withColumns(
            {
                "mid": F.when(
                    is_valid, documents.get_raw_text(wrapped_doc, "$[0].common.mid")
                ),
                "ts": F.when(is_valid, ts),
                "kind": kind,
                "doc": F.when(is_valid, documents.value(wrapped_doc, "$[0]")),
            }
        )
    )


def filter_valid(validated: DataFrame) -> DataFrame:
    """Keep the rows whose verdict is 'ok'."""
    return validated.where(F.col("verdict") == OK)


def rejected(validated: DataFrame) -> DataFrame:
    """Return the sequence number, verdict and raw message of rows that failed validation."""
    return validated.where(F.col("verdict") != OK).select("seq", "verdict", "message")


def arrival_date() -> Column:
    """Return the date on which a raw message was received."""
    return times.day_of(F.unix_millis("received_at"))


def filter_by_arrival_date(messages: DataFrame, days: Sequence[date]) -> DataFrame:
    """Keep the raw messages received on the given days."""
    if not days:
        return messages.limit(0)
    # The range predicate lets the scan skip files from other days.
    start = F.timestamp_millis(F.lit(times.start_of_day_ms(min(days))))
    end = F.timestamp_millis(
        F.lit(times.start_of_day_ms(max(days) + timedelta(days=1)))
    )
    return messages.where(
        F.col("received_at").between(start, end) & arrival_date().isin(list(days))
    )


def is_start(doc: Column, root: str = "$") -> Column:
    """Return whether a message is an app launch, which yields no page or display records."""
    return documents.is_object(doc, f"{root}.start")


def is_page(doc: Column, root: str = "$") -> Column:
    """Return whether a message is a page view."""
    return documents.is_object(doc, f"{root}.page") & ~is_start(doc, root)


def parse_logs(messages: DataFrame) -> DataFrame:
    """Parse each message into a typed row; rejected rows have only `seq`, `verdict` and `message`."""
    doc = F.col("doc")
    display_ct = F.coalesce(
        F.array_size(documents.elements(doc, "$.displays")), F.lit(0)
    )
    return judge_logs(messages).select(
        "seq",
        "verdict",
        "mid",
        documents.text(doc, "$.common.uid").alias("uid"),
        documents.text(doc, "$.common.is_new").alias("is_new"),
        "ts",
        times.ms_to_timestamp(F.col("ts")).alias("event_time"),
        F.when(doc.isNotNull(), is_start(doc)).alias("has_start"),
        documents.text(doc, "$.page.page_id").alias("page_id"),
        documents.text(doc, "$.page.last_page_id").alias("last_page_id"),
        documents.text(doc, "$.page.item").alias("item"),
        documents.get_integer(doc, "$.page.during_time").alias("during_time"),
        F.when(doc.isNotNull(), display_ct).alias("display_ct"),
        F.when(doc.isNull(), F.col("message")).alias("message"),
    )


def classify_logs(validated: DataFrame) -> DataFrame:
    """Select the columns needed to split validated logs; `kind` is 'start', 'page' or 'other'."""
    return validated.select("seq", "verdict", "mid", "ts", "kind", "message")


def _corrected_common(doc: Column) -> Column:
    original_common = documents.get_object_entries(doc, "$.common")
    return documents.overlay(
        original_common, documents.to_variant_map(is_new=F.col("is_new"))
    )


def whole_records(flagged: DataFrame, kind: str) -> DataFrame:
    """Return the valid messages of one `kind` as JSON records with the corrected `is_new`.

    Unknown keys are preserved. Each record includes the message's sequence number, which downstream
    jobs need to break timestamp ties. Messages in the apps' standard layout take a regex fast path,
    at a quarter of the cost of parsing and reserializing them.
    """
    message = F.col("message")
    doc = F.parse_json("message")
    replacement = F.format_string('{"_seq":%d,$1"%s"', "seq", "is_new")
    common = F.to_variant_object(_corrected_common(doc))
    rebuilt = documents.overlay(
        documents.get_object_entries(doc),
        documents.to_variant_map(common=common, seq=F.col("seq")),
    )
    use_fast_path = message.rlike(spelling.COMPACT_IS_NEW_PATTERN) | message.rlike(
        spelling.PLAIN_MESSAGE
    )
    for unsafe_substring in ("\n", "\r", '"_seq"'):
        use_fast_path &= ~message.contains(unsafe_substring)
    record = F.when(
        use_fast_path,
        F.regexp_replace(message, F.lit(spelling.IS_NEW_PATTERN), replacement),
    )
    return flagged.where(F.col("kind") == kind).select(
        record.otherwise(F.to_json(rebuilt)).alias("record")
    )


def display_records(flagged: DataFrame) -> DataFrame:
    """Return one flat JSON record per element of `displays` in valid non-launch messages.

    Each record has the element's fields and slot, plus the message's common fields, page id,
    timestamp and sequence number, which take precedence on key conflicts. Simple messages, which
    have no conflicts, take a string-splitting fast path. All others are parsed and reserialized.
    """
    candidates = flagged.where(
        (F.col("kind") != "start") & documents.may_contain_names("displays")
    )
    with_displays = _with_parsed_displays(_with_plain_displays(candidates))
    slot = F.concat(
        F.lit(f'"{documents.JSON_KEYS["slot"]}":'), (F.col("index") + 1).cast("string")
    )
    fields = F.concat_ws(",", F.nullif("own", F.lit("")), "shared", slot)
    return with_displays.select(
        "shared", F.posexplode("displays").alias("index", "own")
    ).select(F.concat(F.lit("{"), fields, F.lit("}")).alias("record"))


def _with_plain_displays(flagged: DataFrame) -> DataFrame:
    """Fast path: add a simple message's per-element (`displays`) and `shared` JSON members."""
    before_flag, after_flag, page_id, displays_text = (
        F.get("parts", i) for i in range(4)
    )
    shared = F.concat(
        *(before_flag, F.lit('"is_new":"'), "is_new", F.lit('"'), after_flag),
        *(F.lit(',"ts":'), F.col("ts").cast("string")),
        *(F.lit(',"page_id":'), F.when(page_id != "", page_id).otherwise("null")),
        *(F.lit(f',"{documents.JSON_KEYS["seq"]}":'), F.col("seq").cast("string")),
    )
    use_fast_path = (displays_text != "") & F.isnotnull("shared")
    return (
        flagged.withColumn(
            "parts", documents.evaluate_once(spelling.split_simple_message("message"))
        )
        .withColumn("shared", shared)
        .withColumn(
            "displays",
            F.when(
                use_fast_path,
                F.split(displays_text, spelling.DISPLAY_DELIMITER_PATTERN),
            ),
        )
    )


def _with_parsed_displays(flagged: DataFrame) -> DataFrame:
    """Fallback: fill in `displays` and `shared` by parsing the messages the fast path skipped."""
    doc = F.col("doc")
    needs_parsing = F.isnull("displays")
    page_id = documents.text(doc, "$.page.page_id")
    extra_fields = documents.to_variant_map(
        ts=F.col("ts"), page_id=page_id, seq=F.col("seq")
    )

    def serialize_display(element: Column) -> Column:
        non_conflicting = F.map_filter(
            documents.get_object_entries(element),
            lambda key, _: ~F.array_contains(F.map_keys("context"), key),
        )
        return documents.strip_braces(F.to_json(non_conflicting))

    displays = F.transform(documents.elements(doc, "$.displays"), serialize_display)
    shared = F.when(
        needs_parsing, documents.strip_braces(F.to_json("context"))
    ).otherwise(F.col("shared"))
    return (
        documents.with_parsed_json(
            flagged.withColumn("message", F.when(needs_parsing, F.col("message")))
        )
        .withColumn(
            "context",
            F.when(
                needs_parsing, documents.overlay(_corrected_common(doc), extra_fields)
            ),
        )
        .withColumns({"displays": F.coalesce("displays", displays), "shared": shared})
    )


def summarize_split_logs(
    starts: DataFrame, pages: DataFrame, displays: DataFrame
) -> DataFrame:
    """Union the main fields of typed start, page and display records, tagged by `topic`."""
    shared_cols = ["seq", F.lit(0).alias("slot"), "common.mid", "common.is_new", "ts"]
    events = pages.select(
        F.lit("page").alias("topic"), *shared_cols, "page.page_id", "page.item"
    )
    events = events.unionByName(
        starts.select(F.lit("start").alias("topic"), *shared_cols),
        allowMissingColumns=True,
    )
    return events.unionByName(
        displays.withColumn("topic", F.lit("display")).select(events.columns)
    )


def explode_displays(pages: DataFrame) -> DataFrame:
    """Explode the parsed events' `displays` into flat rows, each with its 1-based `slot`."""
    return pages.select("*", F.posexplode("displays").alias("index", "shown")).select(
        "seq",
        (F.col("index") + 1).alias("slot"),
        "shown.*",
        "ts",
        "page.page_id",
        "common.*",
    )
