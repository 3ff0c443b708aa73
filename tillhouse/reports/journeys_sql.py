"""DuckDB queries for the visitor journey reports."""

from tillhouse.plans.shared_sql import DISPLAYS_CTE, VIEWS_CTE, parse_id, total

_SESSIONS_CTES = f"""{VIEWS_CTE},
    sessions AS (
        SELECT *, sum(is_entry::INT) OVER (PARTITION BY mid ORDER BY ts, seq) AS session_no
        FROM views)"""

ENTRY_SESSIONS = f"""
    WITH {_SESSIONS_CTES}
    SELECT mid, first(seq ORDER BY ts, seq) AS first_seq, min(ts) AS start_ts, max(ts) AS end_ts,
           first(ch ORDER BY ts, seq) AS ch, first(page_id ORDER BY ts, seq) AS landing_page,
           last(page_id ORDER BY ts, seq) AS exit_page, bool_or(is_entry) AS has_entry,
           count(*) AS pv_ct, {total("during_time")} AS dur_sum
    FROM sessions GROUP BY mid, session_no"""

PAGE_TRANSITIONS = f"""
    WITH {_SESSIONS_CTES}
    SELECT from_page, to_page, is_exit, count(*) AS move_ct,
           count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
    FROM (SELECT page_id AS from_page, lead(page_id) OVER w AS to_page,
                 lead(seq) OVER w IS NULL AS is_exit
          FROM sessions WINDOW w AS (PARTITION BY mid, session_no ORDER BY ts, seq))
    GROUP BY 1, 2, 3"""

TOP_SESSION_PATHS = f"""
    WITH {_SESSIONS_CTES},
    steps AS (
        SELECT *, coalesce(page_id, '?') AS step FROM sessions
        QUALIFY step IS DISTINCT FROM
                lag(step) OVER (PARTITION BY mid, session_no ORDER BY ts, seq)),
    paths AS (
        SELECT mid, string_agg(step, '>' ORDER BY ts, seq) AS path
        FROM steps GROUP BY mid, session_no)
    SELECT (row_number() OVER (ORDER BY count(*) DESC, path))::INT AS place, path,
           count(*) AS session_ct, count(DISTINCT mid) AS device_ct
    FROM paths GROUP BY path QUALIFY place <= 100"""

CONVERSION_FUNNEL = f"""
    WITH {VIEWS_CTE},
    device_days AS (
        SELECT dt, first(ch ORDER BY ts, seq) AS ch,
               string_agg(CASE page_id WHEN 'good_detail' THEN 'd' WHEN 'cart' THEN 'c'
                                       WHEN 'trade' THEN 't' WHEN 'payment' THEN 'p' ELSE '' END,
                          '' ORDER BY ts, seq) AS steps
        FROM views GROUP BY mid, dt)
    SELECT dt, ch, count(*) AS device_ct, count(*) FILTER (steps LIKE '%d%') AS detail_ct,
           count(*) FILTER (steps LIKE '%d%c%') AS cart_ct,
           count(*) FILTER (steps LIKE '%d%c%t%') AS trade_ct,
           count(*) FILTER (steps LIKE '%d%c%t%p%') AS payment_ct
    FROM device_days GROUP BY dt, ch"""

IMPRESSIONS_CTES = f"""{VIEWS_CTE}, {DISPLAYS_CTE},
    impressions AS (
        SELECT *, {parse_id("item")} AS sku_id,
               EXISTS (SELECT 1 FROM views v
                       WHERE v.mid = d.mid AND v.item = d.item AND v.page_id = 'good_detail'
                         AND v.ts > d.ts AND v.ts <= d.ts + 60000) AS clicked
        FROM displays d
        WHERE mid IS NOT NULL AND ts IS NOT NULL AND item_type = 'sku_id' AND sku_id IS NOT NULL)"""

DISPLAY_CLICK_THROUGH = f"""
    WITH {IMPRESSIONS_CTES}
    SELECT page_id, display_type, display_order, count(*) AS display_ct,
           count(*) FILTER (clicked) AS clicked_ct, clicked_ct / display_ct AS click_rate
    FROM impressions GROUP BY 1, 2, 3"""
