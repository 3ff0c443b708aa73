"""DuckDB reference queries for the buyer and order reports."""

from tillhouse.plans.shared_sql import (
    CHANGES_CTES,
    TIMED_ORDERS_CTE,
    TIMED_PAYMENTS_CTE,
    parse_birth_date,
    json_columns,
    money_total,
    parse_id,
    parse_timestamp_ms,
)


def _quintile_score(order_by: str) -> str:
    return f"(1 + 5 * (rank() OVER (ORDER BY {order_by}) - 1) // count(*) OVER ())::INT"


RFM_SEGMENTS = f"""
    WITH {TIMED_ORDERS_CTE}
    SELECT *, {_quintile_score("recency_days DESC")} AS r_score, {_quintile_score("order_ct")} AS f_score,
           {_quintile_score("amount")} AS m_score
    FROM (SELECT user_id, (DATE '2024-03-01' - max(dt))::INT AS recency_days, count(*) AS order_ct,
                 {money_total("total_amount")} AS amount
          FROM timed_orders WHERE user_id IS NOT NULL GROUP BY user_id)"""

BUYER_DEMOGRAPHICS = f"""
    WITH {TIMED_ORDERS_CTE}
    SELECT category3_id, gender, if(born <= dt, (dt - born) // 3650 * 10, NULL)::INT AS age_band,
           count(DISTINCT user_id) AS buyer_ct, count(DISTINCT order_id) AS order_ct,
           {money_total("split_total_amount")} AS amount
    FROM timed_orders o
    JOIN (SELECT DISTINCT *, {parse_timestamp_ms("create_time")} AS ts FROM order_detail) d
      ON d.order_id = o.id AND abs(d.ts - o.ts) <= 300000
    LEFT JOIN sku_info s ON s.id = d.sku_id
    LEFT JOIN (SELECT *, {parse_birth_date("birthday")} AS born FROM user_info) u ON u.id = o.user_id
    GROUP BY 1, 2, 3"""

CART_ABANDONMENT = f"""
    WITH {TIMED_ORDERS_CTE}
    SELECT c.id AS cart_id, user_id, sku_id, sku_num, create_time,
           (sku_num::DECIMAL(18,0) * price)::DECIMAL(38,2) AS left_value
    FROM (SELECT DISTINCT *, {parse_timestamp_ms("create_time")} AS ts FROM sku_action) c
    LEFT JOIN sku_info s ON s.id = c.sku_id
    WHERE topic = 'cart' AND user_id IS NOT NULL AND sku_id IS NOT NULL AND ts IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM timed_orders o JOIN order_detail d ON d.order_id = o.id
                      WHERE o.user_id = c.user_id AND d.sku_id = c.sku_id
                        AND o.ts - c.ts BETWEEN 0 AND 86400000)"""

CHANNEL_ATTRIBUTION = f"""
    WITH {TIMED_ORDERS_CTE},
    touches AS (
        SELECT seq, ts, {parse_id("common.uid")} AS uid, common.ch, page.page_id FROM page_log
        WHERE coalesce(page.last_page_id, '') = '')
    SELECT id AS order_id, user_id, total_amount, seq AS touch_seq, ch, page_id AS landing_page,
           o.ts - t.ts AS lag_ms
    FROM timed_orders o
    LEFT JOIN touches t ON t.uid = o.user_id AND o.ts - t.ts BETWEEN 0 AND 86400000
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY t.ts DESC, seq DESC) = 1"""

PAYMENT_LATENCY = f"""
    WITH {TIMED_ORDERS_CTE}, {TIMED_PAYMENTS_CTE},
    waits AS (
        SELECT dt, payment_type, (p.ts - o.ts) // 1000 AS wait
        FROM timed_orders o JOIN timed_payments p ON p.order_id = o.id
        QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY p.ts, p.id) = 1)
    SELECT dt, payment_type, count(*) AS order_ct,
           min(wait) FILTER (covered >= 50 * n) AS p50_seconds,
           min(wait) FILTER (covered >= 90 * n) AS p90_seconds,
           min(wait) FILTER (covered >= 99 * n) AS p99_seconds,
           avg(wait) AS mean_seconds, count(*) FILTER (wait > 2700) AS overdue_ct
    FROM (SELECT *, 100 * count(*) OVER (w ORDER BY wait) AS covered, count(*) OVER w AS n
          FROM waits WINDOW w AS (PARTITION BY dt, payment_type))
    GROUP BY 1, 2"""

ORDER_STATUS_DURATIONS = f"""
    WITH {CHANGES_CTES},
    stays AS (
        SELECT * FROM (
            SELECT seq, {json_columns("doc", "ts")},
                   {json_columns("data", "id", texts="order_status")}
            FROM changes WHERE source_table = 'order_info' AND is_upsert)
        WHERE ts IS NOT NULL AND id IS NOT NULL AND order_status IS NOT NULL
        QUALIFY order_status IS DISTINCT FROM
                lag(order_status) OVER (PARTITION BY id ORDER BY ts, seq))
    SELECT from_status, to_status, count(*) AS move_ct, avg(stayed) AS mean_seconds,
           max(stayed) AS max_seconds
    FROM (SELECT order_status AS from_status, lead(order_status) OVER w AS to_status,
                 lead(ts) OVER w - ts AS stayed
          FROM stays WINDOW w AS (PARTITION BY id ORDER BY ts, seq))
    WHERE to_status IS NOT NULL GROUP BY 1, 2"""
