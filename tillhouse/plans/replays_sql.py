"""DuckDB reference queries for streaming job outputs that no single layer's query covers."""

from tillhouse import schemas
from tillhouse.plans import layers_sql
from tillhouse.plans.shared_sql import (
    CHANGES_CTES,
    LOGS_CTES,
    TIMED_ORDERS_CTE,
    TIMED_PAYMENTS_CTE,
    VIEWS_CTE,
    date_from_ms,
    json_columns,
    money_total,
    parse_id,
    parse_timestamp_ms,
    total,
    window_bounds,
    segmentation_ctes,
)

ARCHIVE_TOTALS = f"""
    SELECT {date_from_ms("epoch_ms(received_at)")} AS dt, count(*) AS message_ct,
           {total("strlen(message) + 1")} AS byte_ct
    FROM ods_log WHERE message IS NOT NULL GROUP BY 1"""

RELAY_TOTALS = f"""
    SELECT topic, {date_from_ms("epoch_ms(received_at)")} AS dt, count(*) AS record_ct,
           {total("strlen(message)")} AS byte_ct, min(seq) AS first_seq, max(seq) AS last_seq
    FROM (SELECT 'ods_log' AS topic, * FROM ods_log UNION ALL SELECT 'ods_db', * FROM ods_db)
    GROUP BY 1, 2"""

_SPLIT_LOGS_CTES = f"""{LOGS_CTES},
    flagged AS (
        SELECT * REPLACE (
            if(row_number() OVER (PARTITION BY mid ORDER BY ts, seq) = 1, '1', '0') AS is_new)
        FROM logs),
    views AS (
        SELECT *, {date_from_ms("ts")} AS dt, coalesce(last_page_id, '') = '' AS is_entry
        FROM flagged WHERE has_page AND NOT has_start),
    displays AS (
        SELECT seq, slot, mid, is_new, ts, page_id, {json_columns("shown", texts="item item_type")}
        FROM (SELECT * EXCLUDE (item), unnest(range(1, display_ct + 1))::INT AS slot,
                     unnest(json_extract(doc, '$.displays[*]')) AS shown
              FROM flagged WHERE NOT has_start AND display_ct > 0))"""

SPLIT_LOGS = f"""
    WITH {_SPLIT_LOGS_CTES}
    SELECT 'page' AS topic, seq, 0 AS slot, mid, is_new, ts, page_id, item FROM views
    UNION ALL SELECT 'start', seq, 0, mid, is_new, ts, NULL, NULL FROM flagged WHERE has_start
    UNION ALL SELECT 'display', seq, slot, mid, is_new, ts, page_id, item FROM displays"""

_DIMENSION_CELLS_CTES = rf"""
    dimension_changes AS (
        SELECT seq, sink_table, payload::JSON AS data, string_split(sink_columns, ',') AS listed,
               list_distinct(string_split(first_value(sink_columns) OVER w, ',')) AS table_columns,
               string_split(coalesce(first_value(sink_pk) OVER w, 'id'), ',') AS key_columns
        FROM routed
        WHERE sink_type = 'hbase' AND sink_table IS NOT NULL AND sink_columns IS NOT NULL
        WINDOW w AS (PARTITION BY sink_table ORDER BY seq)),
    written AS (
        SELECT *, [coalesce(data ->> k, '') FOR k IN key_columns] AS key_values,
               unnest(table_columns) AS column_name
        FROM dimension_changes),
    writes AS (
        SELECT seq, sink_table, array_to_string(key_values, ',') AS row_key, column_name,
               coalesce(if(json_type(data -> column_name) = 'DOUBLE',
                           regexp_replace(data ->> column_name, '\.0$', ''),
                           data ->> column_name), '') AS cell
        FROM written
        WHERE list_contains(listed, column_name) AND NOT list_contains(key_values, '')),
    cells AS (
        SELECT sink_table, row_key, column_name, arg_max(cell, seq) AS cell
        FROM writes GROUP BY 1, 2, 3)"""

DIMENSION_CELLS = (
    f"WITH {layers_sql.ROUTED_CTES}, {_DIMENSION_CELLS_CTES} SELECT * FROM cells"
)

VISITOR_STATS_FROM_RAW = f"WITH {_SPLIT_LOGS_CTES}, {layers_sql.VISITOR_STATS_CTES} SELECT * FROM visitor_stats"

_LINE_COLUMNS = json_columns(
    "data",
    "id order_id sku_id sku_num",
    "order_price split_total_amount split_activity_amount split_coupon_amount",
    "sku_name create_time",
)
_PAYMENT_COLUMNS = json_columns(
    "data",
    "id order_id user_id",
    "total_amount",
    "subject payment_type create_time callback_time",
)
_ACTION_COLUMNS = json_columns(
    "data", "sku_id order_id", "refund_amount", "appraise create_time"
)
SKU_COLUMNS = json_columns("data", "id spu_id tm_id category3_id", "price", "sku_name")

# These CTEs shadow the stored fact tables, so the layer queries read from them instead.
_ROUTED_FACTS_CTES = f"""{layers_sql.ROUTED_CTES},
    facts AS (SELECT sink_table, payload::JSON AS data FROM routed WHERE sink_type = 'kafka'),
    order_info AS (
        SELECT {layers_sql.ORDER_COLUMNS} FROM facts WHERE sink_table = 'dwd_order_info'),
    order_detail AS (SELECT {_LINE_COLUMNS} FROM facts WHERE sink_table = 'dwd_order_detail'),
    payment_info AS (SELECT {_PAYMENT_COLUMNS} FROM facts WHERE sink_table = 'dwd_payment_info'),
    sku_action AS (
        SELECT {_ACTION_COLUMNS}, CASE sink_table
            WHEN 'dwd_favor_info' THEN 'favor' WHEN 'dwd_cart_info' THEN 'cart'
            WHEN 'dwd_order_refund_info' THEN 'refund' WHEN 'dwd_comment_info' THEN 'comment'
            END AS topic
        FROM facts)"""

PROVINCE_STATS_FROM_RAW = f"""
    WITH {_ROUTED_FACTS_CTES}, {layers_sql.WIDE_CTES}, {layers_sql.PROVINCE_STATS_CTE}
    SELECT * FROM province_stats"""


def _lookup_as_of_arrival(dimension: str, join_key: str, column: str) -> str:
    return f"""(
        SELECT arg_max(cell, seq) FROM history
        WHERE sink_table = 'dim_{dimension}' AND column_name = '{column}'
          AND try_cast(row_key AS BIGINT) = {join_key} AND seq < greatest(order_seq, line_seq))"""


def _lookup_id_as_of_arrival(column: str) -> str:
    id_expr = f"regexp_extract({_lookup_as_of_arrival('sku_info', 'sku_id', column)}, '^-?[0-9]+$')"
    return f"try_cast({id_expr} AS BIGINT) AS {column}"


ARRIVED_LINES = f"""
    WITH {layers_sql.ROUTED_CTES}, {_DIMENSION_CELLS_CTES},
    supplied(sink_table, id, column_name, cell) AS (
        SELECT 'dim_user_info', id, 'gender', gender FROM user_info
        UNION ALL
        SELECT 'dim_sku_info', id, unnest(['sku_name', 'price', 'spu_id', 'tm_id', 'category3_id']),
               unnest([sku_name, price::TEXT, spu_id::TEXT, tm_id::TEXT, category3_id::TEXT])
        FROM sku_info
        UNION ALL
        SELECT if(dim = 'spu', 'dim_spu_info', 'dim_base_' || dim), id,
               CASE dim WHEN 'spu' THEN 'spu_name' WHEN 'trademark' THEN 'tm_name' ELSE 'name' END,
               name
        FROM base_dim),
    history AS (
        FROM writes
        UNION ALL SELECT -1, sink_table, id::TEXT, column_name, coalesce(cell, '') FROM supplied),
    facts AS (SELECT seq, sink_table, payload::JSON AS data FROM routed WHERE sink_type = 'kafka'),
    heads AS (
        SELECT seq, {layers_sql.ORDER_COLUMNS} FROM facts WHERE sink_table = 'dwd_order_info'),
    lines AS (SELECT seq, {_LINE_COLUMNS} FROM facts WHERE sink_table = 'dwd_order_detail'),
    pairs AS (
        SELECT o.seq AS order_seq, l.seq AS line_seq, order_id, user_id, province_id, sku_id,
               split_total_amount
        FROM heads o JOIN lines l ON o.id = l.order_id
        WHERE abs({parse_timestamp_ms("o.create_time")} - {parse_timestamp_ms("l.create_time")}) <= 300000),
    with_skus AS (
        SELECT *, {_lookup_as_of_arrival("user_info", "user_id", "gender")} AS user_gender,
               {_lookup_as_of_arrival("base_province", "province_id", "name")} AS province_name,
               {_lookup_as_of_arrival("sku_info", "sku_id", "sku_name")} AS sku_name,
               try_cast({_lookup_as_of_arrival("sku_info", "sku_id", "price")} AS DECIMAL(20,2)) order_price,
               {", ".join(map(_lookup_id_as_of_arrival, ["spu_id", "tm_id", "category3_id"]))}
        FROM pairs)
    SELECT *, {_lookup_as_of_arrival("spu_info", "spu_id", "spu_name")} AS spu_name,
           {_lookup_as_of_arrival("base_trademark", "tm_id", "tm_name")} AS tm_name,
           {_lookup_as_of_arrival("base_category3", "category3_id", "name")} AS category3_name
    FROM with_skus"""


def _daily_totals(summary_name: str, table: str, measures: list[str]) -> str:
    sum_exprs = ", ".join(money_total(measure) for measure in measures)
    return f"""
        SELECT '{summary_name}' AS summary, dt, unnest({measures}) AS measure, unnest(sums) AS total
        FROM (SELECT stt[:10]::DATE AS dt, [{sum_exprs}] AS sums FROM {table} GROUP BY 1)"""


CONTROL_TOTALS = f"""
    WITH RECURSIVE {_SPLIT_LOGS_CTES}, {_ROUTED_FACTS_CTES}, {_DIMENSION_CELLS_CTES},
    page_log AS (SELECT ts, {{'page_id': page_id, 'item': item}} AS page FROM views),
    searches AS (SELECT seq, ts, item AS text FROM views WHERE page_id = 'good_list'),
    renamed AS (
        SELECT try_cast(row_key AS BIGINT) AS id,
               max(cell) FILTER (column_name = 'sku_name') AS sku_name
        FROM cells WHERE sink_table = 'dim_sku_info' GROUP BY row_key),
    current_skus AS (
        SELECT * FROM (
            SELECT * FROM sku_info ANTI JOIN renamed USING (id) UNION ALL BY NAME FROM renamed)),
    sku_info AS (FROM current_skus),
    {layers_sql.VISITOR_STATS_CTES}, {layers_sql.WIDE_CTES}, {layers_sql.PROVINCE_STATS_CTE},
    {layers_sql.PRODUCT_STATS_CTES},
    {segmentation_ctes("SELECT text FROM searches UNION SELECT sku_name FROM sku_info")},
    {layers_sql.SEARCH_KEYWORDS_CTE}, {layers_sql.PRODUCT_KEYWORDS_CTE}
    {_daily_totals("visitor", "visitor_stats", ["uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum"])}
    UNION ALL {_daily_totals("product", "product_stats", list(schemas.PRODUCT_MEASURES))}
    UNION ALL {_daily_totals("province", "province_stats", ["order_amount", "order_count"])}
    UNION ALL
    SELECT 'keyword', stt[:10]::DATE, source, {money_total("ct")}
    FROM (FROM search_keywords UNION ALL FROM product_keywords) GROUP BY 2, 3"""

ORDER_MIRROR = f"""
    WITH {CHANGES_CTES}
    SELECT id, user_id, province_id, order_status, total_amount, create_time, operate_time,
           seq AS last_seq
    FROM (SELECT seq, type, {layers_sql.ORDER_COLUMNS} FROM changes
          WHERE source_table = 'order_info' AND (is_upsert OR type = 'delete'))
    WHERE id IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY id) AND type <> 'delete'"""

SKU_VERSIONS_CTES = f"""{CHANGES_CTES},
    versions AS (
        SELECT * FROM (SELECT seq, received_at, {SKU_COLUMNS} FROM changes
                       WHERE source_table = 'sku_info' AND is_upsert)
        WHERE id IS NOT NULL)"""

ENRICHED_LINES = f"""
    WITH {SKU_VERSIONS_CTES}
    SELECT l.seq, l.id AS detail_id, l.sku_id, v.seq AS dim_seq,
           if(v.seq IS NULL, s.sku_name, v.sku_name) AS sku_name,
           if(v.seq IS NULL, s.price, v.price) AS sku_price
    FROM (SELECT seq, {json_columns("data", "id sku_id")} FROM changes
          WHERE source_table = 'order_detail' AND contains(type, 'insert')) l
    ASOF LEFT JOIN versions v ON v.id = l.sku_id AND l.seq > v.seq
    LEFT JOIN sku_info s ON s.id = l.sku_id"""

LATENESS = f"""
    SELECT {window_bounds("ts", 5000)}, count(*) FILTER (coalesce(overdue, -1) < 0) AS on_time_ct,
           count(*) FILTER (overdue >= 0) AS late_ct,
           max(overdue) FILTER (overdue >= 0) AS max_late_ms
    FROM (SELECT ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                     - 3000 - (ts // 5000 + 1) * 5000 AS overdue
          FROM page_log WHERE ts IS NOT NULL)
    GROUP BY 1, 2"""

UNIQUE_VIEWS = f"""
    WITH {VIEWS_CTE}
    SELECT min(seq) AS seq, mid, ts, page_id, last_page_id, item, during_time
    FROM views GROUP BY ALL"""

GAP_SESSIONS = f"""
    WITH {VIEWS_CTE},
    gaps AS (
        SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts, seq), 0) AS gap
        FROM views)
    SELECT mid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS pv_ct,
           count(*) FILTER (page_id = 'good_detail') AS click_ct, {total("during_time")} AS dur_sum
    FROM (SELECT *, sum((gap > 1800000)::INT) OVER (PARTITION BY mid ORDER BY ts, seq) AS visit
          FROM gaps)
    GROUP BY mid, visit"""

TRENDING_SKUS = f"""
    WITH counts AS (
        SELECT (ts // 600000 - back) * 600000 AS start_ms, sku_id, count(*) AS click_ct
        FROM (SELECT ts, {parse_id("page.item")} AS sku_id, unnest(range(6)) AS back FROM page_log
              WHERE page.page_id = 'good_detail' AND ts IS NOT NULL)
        WHERE sku_id IS NOT NULL GROUP BY 1, 2)
    SELECT epoch_ms(start_ms)::VARCHAR AS stt, epoch_ms(start_ms + 3600000)::VARCHAR AS edt,
           (row_number() OVER (PARTITION BY start_ms ORDER BY click_ct DESC, sku_id))::INT AS place,
           sku_id, sku_name, click_ct
    FROM counts LEFT JOIN sku_info ON id = sku_id QUALIFY place <= 10"""

BRAND_REVENUE = f"""
    SELECT {date_from_ms("ts")} AS dt, tm_id, t.name AS tm_name, count(*) AS line_ct,
           {total("sku_num")} AS sku_num, {money_total("split_total_amount")} AS amount
    FROM (SELECT *, {parse_timestamp_ms("create_time")} AS ts FROM order_detail) d
    LEFT JOIN sku_info s ON s.id = d.sku_id
    LEFT JOIN base_dim t ON t.dim = 'trademark' AND t.id = s.tm_id
    WHERE ts IS NOT NULL GROUP BY 1, 2, 3"""

PAYMENT_SUMMARY = f"""
    WITH {TIMED_PAYMENTS_CTE}
    SELECT date_trunc('hour', epoch_ms(ts)) AS hour_start, payment_type, count(*) AS payment_ct,
           count(DISTINCT order_id) AS order_ct, {money_total("total_amount")} AS amount
    FROM timed_payments GROUP BY 1, 2"""

UNPAID_ORDERS = f"""
    WITH {TIMED_ORDERS_CTE}, {TIMED_PAYMENTS_CTE}
    SELECT id AS order_id, user_id, province_id, total_amount, create_time,
           epoch_ms(ts + 2700000) AS deadline
    FROM timed_orders o
    WHERE NOT EXISTS (SELECT 1 FROM timed_payments p
                      WHERE p.order_id = o.id AND p.ts - o.ts BETWEEN -5000 AND 2700000)"""

# Asia/Shanghai is UTC+8 with no daylight saving time, so a fixed offset is safe.
SHOP_DAYS = f"""
    WITH facts AS (
        SELECT 'view' AS kind, ts, common.mid AS mid FROM page_log WHERE mid NOTNULL
        UNION ALL BY NAME
        SELECT DISTINCT 'order' AS kind, {parse_timestamp_ms("create_time")} AS ts, id, user_id, total_amount
        FROM order_info
        UNION ALL BY NAME
        SELECT DISTINCT 'payment' AS kind, {parse_timestamp_ms("create_time")} AS ts, id, total_amount
        FROM payment_info)
    SELECT {date_from_ms("ts + 8 * 3600000")} AS dt, count(mid) AS pv_ct, count(DISTINCT mid) AS uv_ct,
           count(*) FILTER (kind = 'order') AS order_ct, count(DISTINCT user_id) AS buyer_ct,
           {money_total("if(kind = 'order', total_amount, 0)")} AS order_amount,
           {money_total("if(kind = 'payment', total_amount, 0)")} AS payment_amount
    FROM facts WHERE ts NOTNULL GROUP BY 1"""
