"""DuckDB reference queries for the expected output of the batch loads."""

from tillhouse.plans import layers_sql
from tillhouse.plans.replays_sql import SKU_VERSIONS_CTES
from tillhouse.plans.shared_sql import (
    CHANGES_CTES,
    DISPLAYS_CTE,
    LOGS_CTES,
    date_from_ms,
    parse_timestamp_ms,
    window_bounds,
)

_MESSAGE_COUNTS = "count(*) AS message_ct, min(seq) AS first_seq, max(seq) AS last_seq"

PARSED_LOGS = f"""
    WITH {LOGS_CTES}
    SELECT seq, verdict, mid, uid, is_new, ts, epoch_ms(ts) AS event_time, has_start, page_id,
           last_page_id, item, during_time, display_ct
    FROM judged_logs LEFT JOIN logs USING (seq)"""

CHANGE_VERDICTS = f"""
    WITH {CHANGES_CTES}
    SELECT source_table, operate_type,
           CASE WHEN doc IS NULL THEN 'malformed' WHEN NOT is_complete THEN 'incomplete'
                WHEN NOT is_upsert THEN 'other_type' WHEN NOT has_data THEN 'empty_data'
                ELSE 'ok' END AS verdict,
           {_MESSAGE_COUNTS}
    FROM envelopes GROUP BY 1, 2, 3"""

REROUTED_CHANGES = f"""
    WITH {layers_sql.ROUTED_CTES},
    today AS (
        SELECT source_table, operate_type,
               if(op <> 'delete' AND sink_type IN ('kafka', 'hbase'), sink_table, NULL)
                   AS new_target
        FROM table_process QUALIFY seq = max(seq) OVER (PARTITION BY source_table, operate_type))
    SELECT source_table, operate_type,
           if(sink_type IN ('kafka', 'hbase'), sink_table, NULL) AS old_target, new_target,
           {_MESSAGE_COUNTS}
    FROM ruled LEFT JOIN today USING (source_table, operate_type) GROUP BY 1, 2, 3, 4"""

MERGED_SKUS = f"""
    WITH {SKU_VERSIONS_CTES}
    SELECT id, sku_name, price, spu_id, tm_id, category3_id, seq AS last_seq
    FROM (FROM versions UNION ALL BY NAME FROM sku_info)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC NULLS LAST) = 1"""

SKU_PRICE_HISTORY = f"""
    WITH {SKU_VERSIONS_CTES},
    starts AS (
        SELECT *, make_timestamp(epoch_us(received_at)) AS valid_from FROM versions
        WINDOW earlier AS (PARTITION BY id ORDER BY seq)
        QUALIFY row_number() OVER earlier = 1 OR price IS DISTINCT FROM lag(price) OVER earlier)
    SELECT id AS sku_id, row_number() OVER w AS version_no, price, seq AS from_seq, valid_from,
           lead(seq) OVER w AS to_seq, lead(valid_from) OVER w AS valid_to
    FROM starts WINDOW w AS (PARTITION BY id ORDER BY seq)"""

DAILY_TRAFFIC = f"""
    WITH {LOGS_CTES}
    SELECT dt, ch, count(*) AS pv_ct, count(DISTINCT mid) AS device_ct,
           count(*) FILTER (arrival_dt > dt) AS late_pv_ct, max(arrival_dt) AS last_arrival_dt
    FROM (SELECT *, {date_from_ms("ts")} AS dt, {date_from_ms("epoch_ms(received_at)")} AS arrival_dt FROM logs)
    WHERE has_page AND NOT has_start GROUP BY dt, ch"""

DAILY_PRODUCT_STATS = f"""
    WITH {DISPLAYS_CTE}, {layers_sql.WIDE_CTES}, {layers_sql.PRODUCT_EVENTS_CTE}
    SELECT {date_from_ms("ts")} AS dt, sku_id, {layers_sql.PRODUCT_MEASURES}
    FROM product_events GROUP BY 1, 2"""

REFUND_STATS = f"""
    SELECT {window_bounds("ts", 5000)}, sku_id,
           coalesce(sum(refund_amount), 0)::DECIMAL(20,2) AS refund_amount,
           count(DISTINCT order_id) AS refund_order_ct
    FROM (SELECT *, {parse_timestamp_ms("create_time")} AS ts FROM sku_action)
    WHERE topic = 'refund' AND sku_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2, 3"""
