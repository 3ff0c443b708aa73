"""DuckDB reference queries for the warehouse layers, valid for both batch and streaming output."""

from tillhouse import schemas
from tillhouse.plans.shared_sql import (
    CHANGES_CTES,
    DISPLAYS_CTE,
    REPORT_MS,
    SEARCHES_CTE,
    TIMED_PAYMENTS_CTE,
    VIEWS_CTE,
    parse_birth_date,
    json_columns,
    money_total,
    parse_id,
    parse_timestamp_ms,
    total,
    window_bounds,
    segmentation_ctes,
)

DISPLAY_LOGS = f"WITH {DISPLAYS_CTE} SELECT * FROM displays"

NEW_VISITOR_FLAGS = f"""
    WITH {VIEWS_CTE}
    SELECT seq, mid, ts, is_new AS claimed_is_new,
           if(row_number() OVER (PARTITION BY mid ORDER BY ts, seq) = 1, '1', '0') AS is_new
    FROM views"""

ORDER_IN_WINDOW = f"""
    WITH {VIEWS_CTE}
    SELECT seq, mid, ts, stt, row_number() OVER w AS place, first_value(seq) OVER w AS earliest_seq
    FROM (SELECT *, {window_bounds("ts", 5000)} FROM views)
    WINDOW w AS (PARTITION BY mid, stt ORDER BY ts, seq)"""

EARLIEST_IN_WINDOW = f"""
    WITH {VIEWS_CTE}
    SELECT mid, seq, ts, page_id, vc, ch, ar, is_new, {window_bounds("ts", 5000)} FROM views
    QUALIFY row_number() OVER (PARTITION BY mid, ts // 5000 ORDER BY ts, seq) = 1"""

SESSION_ENTRIES = f"""
    WITH {VIEWS_CTE} SELECT seq, mid, ts, page_id, vc, ch, ar, is_new FROM views WHERE is_entry"""

MARKED_VIEWS_CTE = """
    marked AS (
        SELECT *, row_number() OVER (PARTITION BY mid, dt ORDER BY ts, seq) = 1 AS is_daily_first,
               lead(ts) OVER w - ts AS gap_ms,
               CASE WHEN NOT is_entry THEN NULL
                    WHEN coalesce(lead(ts) OVER w - ts, 5000) >= 5000 THEN 'timeout'
                    WHEN lead(is_entry) OVER w THEN 'reentry' END AS bounce
        FROM views WINDOW w AS (PARTITION BY mid ORDER BY ts, seq))"""

DAILY_VISITORS = f"""
    WITH {VIEWS_CTE}, {MARKED_VIEWS_CTE}
    SELECT mid, dt, seq, ts, uid, vc, ch, ar, is_new, page_id FROM marked WHERE is_daily_first"""

BOUNCES = f"""
    WITH {VIEWS_CTE}, {MARKED_VIEWS_CTE}
    SELECT seq, mid, ts, page_id, vc, ch, ar, is_new FROM marked WHERE bounce IS NOT NULL"""

MARKED_VISITS = f"""
    WITH {VIEWS_CTE}, {MARKED_VIEWS_CTE}
    SELECT seq, mid, ts, is_entry, is_daily_first, gap_ms, bounce FROM marked"""

VISITOR_MEASURES = f"""
    WITH {VIEWS_CTE}, {MARKED_VIEWS_CTE}
    SELECT vc, ch, ar, is_new, ts, 0::BIGINT AS uv_ct, 1::BIGINT AS pv_ct,
           is_entry::BIGINT AS sv_ct, 0::BIGINT AS uj_ct, coalesce(during_time, 0) AS dur_sum
    FROM marked
    UNION ALL SELECT vc, ch, ar, is_new, ts, 1, 0, 0, 0, 0 FROM marked WHERE is_daily_first
    UNION ALL SELECT vc, ch, ar, is_new, ts, 0, 0, 0, 1, 0 FROM marked WHERE bounce NOTNULL"""

VISITOR_STATS_CTES = f"""{MARKED_VIEWS_CTE},
    visitor_stats AS (
        SELECT {window_bounds("ts", 5000)}, vc, ch, ar, is_new,
               count(*) FILTER (is_daily_first) AS uv_ct, count(*) AS pv_ct,
               count(*) FILTER (is_entry) AS sv_ct, count(bounce) AS uj_ct,
               {total("during_time")} AS dur_sum, min(ts) AS ts
        FROM marked GROUP BY 1, 2, 3, 4, 5, 6)"""

VISITOR_STATS = f"WITH {VIEWS_CTE}, {VISITOR_STATS_CTES} SELECT * FROM visitor_stats"

CURRENT_RULES = """
    SELECT source_table, operate_type, seq, sink_type, sink_table, sink_columns, sink_pk,
           sink_extend, deleted
    FROM (SELECT *, first_value(op = 'delete') OVER (
              PARTITION BY source_table, operate_type ORDER BY seq DESC) AS deleted
          FROM table_process)
    WHERE op <> 'delete'
    QUALIFY row_number() OVER (PARTITION BY source_table, operate_type ORDER BY seq DESC) = 1"""

ROUTED_CTES = f"""{CHANGES_CTES},
    ruled AS (
        SELECT c.*, r.sink_type, r.sink_table, r.sink_columns, r.sink_pk
        FROM (SELECT * FROM changes WHERE is_upsert) c
        ASOF LEFT JOIN (SELECT * FROM table_process WHERE op <> 'delete') r
          ON c.source_table = r.source_table AND c.operate_type = r.operate_type AND c.seq > r.seq),
    routed AS (
        SELECT *, array_to_string(kept, ',') AS fields,
               '{{' || array_to_string(
                   [to_json(k) || ':' || regexp_replace(coalesce(data -> k, 'null'), '[.]0$', '')
                    FOR k IN kept], ',')
               || '}}' AS payload
        FROM (SELECT *, list_sort([k FOR k IN json_keys(data)
                                   IF list_contains(string_split(sink_columns, ','), k)]) AS kept
              FROM ruled WHERE sink_type IN ('kafka', 'hbase')))"""

ROUTED_CHANGES = (
    f"WITH {ROUTED_CTES} SELECT seq, sink_type, sink_table, fields, payload FROM routed"
)

ORDER_AMOUNTS = "total_amount activity_reduce_amount coupon_reduce_amount original_total_amount feight_fee"
ORDER_COLUMNS = json_columns(
    "data",
    "id province_id user_id",
    ORDER_AMOUNTS,
    "order_status expire_time create_time operate_time",
)

ORDER_FACTS = f"""
    WITH {CHANGES_CTES},
    facts AS (SELECT seq, {ORDER_COLUMNS} FROM changes
              WHERE source_table = 'order_info' AND contains(type, 'insert'))
    SELECT seq, {", ".join(schemas.ORDER.names)},
           strftime(epoch_ms(create_ts), '%Y-%m-%d') AS create_date,
           strftime(epoch_ms(create_ts), '%H') AS create_hour, create_ts
    FROM (SELECT *, {parse_timestamp_ms("create_time")} AS create_ts FROM facts)"""

JOINED_ORDERS_CTE = f"""
    joined AS (
        SELECT o.* EXCLUDE (id, operate_time), d.* EXCLUDE (id, create_time, ts),
               d.id AS detail_id, (d.ts - o.ts) // 1000 AS lag_seconds
        FROM (SELECT *, {parse_timestamp_ms("create_time")} AS ts FROM order_info) o
        JOIN (SELECT *, {parse_timestamp_ms("create_time")} AS ts FROM order_detail) d
          ON d.order_id = o.id AND abs(d.ts - o.ts) <= 300000)"""

JOINED_ORDERS = f"""
    WITH {JOINED_ORDERS_CTE}
    SELECT order_id, user_id, province_id, total_amount, create_time, detail_id, sku_id, sku_name,
           order_price, sku_num, split_total_amount, lag_seconds
    FROM joined"""

MERGED_WIDE = """
    SELECT d.id AS detail_id, order_id, order_status,
           coalesce(d.create_time, o.create_time) AS create_time,
           substr(coalesce(d.create_time, o.create_time), 1, 10) AS create_date,
           coupon_reduce_amount, activity_reduce_amount, original_total_amount, feight_fee,
           total_amount, user_id, sku_id, coalesce(d.sku_name, s.sku_name) AS sku_name,
           coalesce(order_price, price) AS order_price, sku_num,
           split_activity_amount, split_coupon_amount, split_total_amount
    FROM (SELECT DISTINCT * FROM order_detail) d
    LEFT JOIN (SELECT DISTINCT * FROM order_info) o ON o.id = d.order_id
    LEFT JOIN sku_info s ON s.id = d.sku_id"""

WIDE_CTES = f"""{JOINED_ORDERS_CTE}, {TIMED_PAYMENTS_CTE},
    products AS (
        SELECT s.id AS sku_id, s.* EXCLUDE (id), p.name AS spu_name, t.name AS tm_name,
               c.name AS category3_name
        FROM sku_info s
        LEFT JOIN base_dim p ON p.dim = 'spu' AND p.id = s.spu_id
        LEFT JOIN base_dim t ON t.dim = 'trademark' AND t.id = s.tm_id
        LEFT JOIN base_dim c ON c.dim = 'category3' AND c.id = s.category3_id),
    wide AS (
        SELECT j.* EXCLUDE (sku_name, order_price), s.* EXCLUDE (sku_id, price),
               s.price AS order_price, NULL::DECIMAL(20,2) AS split_feight_fee,
               NULL::VARCHAR AS operate_time, substr(create_time, 1, 10) AS create_date,
               substr(create_time, 12, 2) AS create_hour, p.name AS province_name,
               p.area_code AS province_area_code, p.iso_code AS province_iso_code,
               p.iso_3166_2 AS province_3166_2_code, u.gender AS user_gender,
               trunc((DATE '2024-03-01' - {parse_birth_date("u.birthday")}) / 365)::INT AS user_age
        FROM joined j
        LEFT JOIN products s ON s.sku_id = j.sku_id
        LEFT JOIN user_info u ON u.id = j.user_id
        LEFT JOIN base_dim p ON p.dim = 'province' AND p.id = j.province_id),
    paid AS (
        SELECT w.* EXCLUDE (user_id, total_amount, ts), w.create_time AS order_create_time,
               p.* EXCLUDE (id, order_id, create_time), p.id AS payment_id,
               p.create_time AS payment_create_time
        FROM timed_payments p
        JOIN wide w ON w.order_id = p.order_id AND w.ts BETWEEN p.ts - 2700000 AND p.ts + 5000)"""

ORDER_WIDE = f"WITH {WIDE_CTES} SELECT {', '.join(schemas.ORDER_WIDE.names)} FROM wide"

PAYMENT_WIDE = (
    f"WITH {WIDE_CTES} SELECT {', '.join(schemas.PAYMENT_WIDE.names)} FROM paid"
)

PROVINCE_STATS_CTE = f"""
    province_stats AS (
        SELECT {window_bounds("wide.ts", 5000)}, province_id, province_name,
               province_area_code AS area_code, province_iso_code AS iso_code,
               province_3166_2_code AS iso_3166_2, sum(split_total_amount) AS order_amount,
               count(DISTINCT order_id) AS order_count, {REPORT_MS} AS ts
        FROM wide GROUP BY 1, 2, 3, 4, 5, 6, 7)"""

PROVINCE_STATS = f"WITH {WIDE_CTES}, {PROVINCE_STATS_CTE} SELECT * FROM province_stats"

PRODUCT_EVENTS_CTE = f"""
    product_events AS (
        SELECT * FROM (
            SELECT 'click' AS kind, {parse_id("page.item")} AS sku_id, ts FROM page_log
            WHERE page.page_id = 'good_detail'
            UNION ALL BY NAME
            SELECT 'display' AS kind, {parse_id("item")} AS sku_id, ts FROM displays
            WHERE item_type = 'sku_id'
            UNION ALL BY NAME
            SELECT topic AS kind, sku_id, {parse_timestamp_ms("create_time")} AS ts, order_id, appraise,
                   refund_amount AS amount
            FROM sku_action WHERE topic IN ('favor', 'cart', 'refund', 'comment')
            UNION ALL BY NAME
            SELECT 'order' AS kind, sku_id, ts, order_id, sku_num, split_total_amount AS amount
            FROM wide
            UNION ALL BY NAME
            SELECT 'payment' AS kind, sku_id, ts, order_id, split_total_amount AS amount FROM paid)
        WHERE sku_id IS NOT NULL AND ts IS NOT NULL)"""

PRODUCT_MEASURES = f"""
    count(*) FILTER (kind = 'display') AS display_ct,
    count(*) FILTER (kind = 'click') AS click_ct,
    count(*) FILTER (kind = 'favor') AS favor_ct,
    count(*) FILTER (kind = 'cart') AS cart_ct,
    {total("if(kind = 'order', sku_num, 0)")} AS order_sku_num,
    {money_total("if(kind = 'order', amount, 0)")} AS order_amount,
    count(DISTINCT order_id) FILTER (kind = 'order') AS order_ct,
    {money_total("if(kind = 'payment', amount, 0)")} AS payment_amount,
    count(DISTINCT order_id) FILTER (kind = 'payment') AS paid_order_ct,
    count(DISTINCT order_id) FILTER (kind = 'refund') AS refund_order_ct,
    {money_total("if(kind = 'refund', amount, 0)")} AS refund_amount,
    count(*) FILTER (kind = 'comment') AS comment_ct,
    count(*) FILTER (kind = 'comment' AND appraise IN ('1204', '1205')) AS good_comment_ct"""

PRODUCT_STATS_CTES = f"""{PRODUCT_EVENTS_CTE},
    product_stats AS (
        SELECT *, price AS sku_price
        FROM (SELECT {window_bounds("ts", 5000)}, sku_id, {PRODUCT_MEASURES}, min(ts) AS ts
              FROM product_events GROUP BY 1, 2, 3)
        LEFT JOIN products USING (sku_id))"""

PRODUCT_STATS = f"""
    WITH {DISPLAYS_CTE}, {WIDE_CTES}, {PRODUCT_STATS_CTES}
    SELECT {", ".join(schemas.PRODUCT_STATS.names)} FROM product_stats"""

SEARCH_WORDS = f"""
    WITH RECURSIVE {SEARCHES_CTE}, {segmentation_ctes("SELECT text FROM searches")}
    SELECT DISTINCT seq, run AS word FROM searches JOIN runs USING (text)"""

SKU_NAME_WORDS = f"""
    WITH RECURSIVE {segmentation_ctes("SELECT sku_name FROM sku_info")}
    SELECT id AS sku_id, (row_number() OVER (PARTITION BY id ORDER BY run_no, pos))::INT AS place,
           word, word IN (SELECT word FROM word_dict) AS listed
    FROM sku_info JOIN words ON text = sku_name"""

SEARCH_KEYWORDS_CTE = f"""
    search_keywords AS (
        SELECT {window_bounds("searches.ts", 10000)}, word AS keyword, 'search' AS source,
               count(DISTINCT seq) AS ct, {REPORT_MS} AS ts
        FROM searches JOIN words USING (text) WHERE searches.ts IS NOT NULL GROUP BY 1, 2, 3)"""

SEARCH_KEYWORD_STATS = f"""
    WITH RECURSIVE {SEARCHES_CTE}, {segmentation_ctes("SELECT text FROM searches")}, {SEARCH_KEYWORDS_CTE}
    SELECT * FROM search_keywords"""

PRODUCT_KEYWORDS_CTE = f"""
    product_keywords AS (
        SELECT stt, edt, word AS keyword, source, sum(n)::BIGINT AS ct, {REPORT_MS} AS ts
        FROM (SELECT stt, edt, sku_name AS text, unnest(['click', 'order', 'cart']) AS source,
                     unnest([click_ct, order_ct, cart_ct]) AS n FROM product_stats)
        JOIN (SELECT DISTINCT text, word FROM words) USING (text)
        WHERE n > 0 GROUP BY 1, 2, 3, 4)"""

PRODUCT_KEYWORD_STATS = f"""
    WITH RECURSIVE {DISPLAYS_CTE}, {WIDE_CTES}, {PRODUCT_STATS_CTES},
        {segmentation_ctes("SELECT sku_name FROM sku_info")}, {PRODUCT_KEYWORDS_CTE}
    SELECT * FROM product_keywords"""
