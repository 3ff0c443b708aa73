"""DuckDB reference queries for the data quality reports."""

from tillhouse.plans.shared_sql import (
    CHANGES_CTES,
    LOGS_CTES,
    date_from_ms,
    money_total,
    parse_timestamp_ms,
)

JOIN_LOSSES = f"""
    WITH facts AS (
        SELECT 'line' AS fact, order_id, {parse_timestamp_ms("create_time")} AS ts,
               split_total_amount AS amount, -300 AS low, 300 AS high
        FROM (SELECT DISTINCT * FROM order_detail)
        UNION ALL
        SELECT 'payment', order_id, {parse_timestamp_ms("create_time")}, total_amount, -5, 2700
        FROM (SELECT DISTINCT * FROM payment_info))
    SELECT fact, {date_from_ms("f.ts")} AS dt,
           CASE WHEN o.id IS NULL THEN 'no_order' WHEN f.ts IS NULL OR o.ts IS NULL THEN 'bad_time'
                WHEN (f.ts - o.ts) / 1000 < low THEN 'too_early'
                WHEN (f.ts - o.ts) / 1000 > high THEN 'too_late' ELSE 'joined' END AS outcome,
           count(*) AS row_ct, {money_total("amount")} AS amount
    FROM facts f
    LEFT JOIN (SELECT DISTINCT id, {parse_timestamp_ms("create_time")} AS ts FROM order_info) o
      ON o.id = f.order_id
    GROUP BY 1, 2, 3"""

ORDER_RECONCILIATION = f"""
    SELECT id AS order_id, total_amount,
           coalesce(l.n, 0) AS line_ct, coalesce(p.n, 0) AS payment_ct,
           (coalesce(original_total_amount, 0) - coalesce(activity_reduce_amount, 0)
            - coalesce(coupon_reduce_amount, 0) + coalesce(feight_fee, 0)
            - coalesce(total_amount, 0))::DECIMAL(38,2) AS header_diff,
           coalesce(l.amount, 0) + coalesce(feight_fee, 0) - coalesce(total_amount, 0) AS line_diff,
           p.amount - coalesce(total_amount, 0) AS payment_diff
    FROM (SELECT DISTINCT * FROM order_info) o
    LEFT JOIN (SELECT order_id, count(*) AS n, {money_total("split_total_amount")} AS amount
               FROM (SELECT DISTINCT * FROM order_detail) GROUP BY 1) l ON l.order_id = o.id
    LEFT JOIN (SELECT order_id, count(*) AS n, {money_total("total_amount")} AS amount
               FROM (SELECT DISTINCT * FROM payment_info) GROUP BY 1) p ON p.order_id = o.id
    WHERE header_diff <> 0 OR line_diff <> 0 OR payment_diff <> 0"""


def _orphan_count_query(
    lookup: str, table: str, column: str, dimension: str | None = None
) -> str:
    dimension = dimension or f"base_dim WHERE dim = '{lookup}'"
    return f"""
        SELECT '{lookup}' AS lookup, count(*) AS row_ct, count(*) - count({column}) AS null_ct,
               count({column}) FILTER (known IS NULL) AS orphan_ct,
               count(DISTINCT {column}) FILTER (known IS NULL) AS orphan_id_ct
        FROM {table} LEFT JOIN (SELECT id AS known FROM {dimension}) ON known = {column}"""


DIMENSION_ORPHANS = f"""
    {_orphan_count_query("user", "order_info", "user_id", "user_info")}
    UNION ALL {_orphan_count_query("province", "order_info", "province_id")}
    UNION ALL {_orphan_count_query("sku", "order_detail", "sku_id", "sku_info")}
    UNION ALL {_orphan_count_query("spu", "sku_info", "spu_id")}
    UNION ALL {_orphan_count_query("trademark", "sku_info", "tm_id")}
    UNION ALL {_orphan_count_query("category3", "sku_info", "category3_id")}"""

ARRIVAL_LAGS = f"""
    WITH {LOGS_CTES},
    lags AS (
        SELECT {date_from_ms("epoch_ms(received_at)")} AS dt, vc, epoch_ms(received_at) - ts AS ms FROM logs)
    SELECT dt, vc, count(*) AS message_ct, min(ms) FILTER (covered >= 50 * n) AS p50_ms,
           min(ms) FILTER (covered >= 95 * n) AS p95_ms,
           min(ms) FILTER (covered >= 99 * n) AS p99_ms, max(ms) AS max_ms,
           count(*) FILTER (ms > 3000) AS over_3s_ct, count(*) FILTER (ms > 20000) AS over_20s_ct
    FROM (SELECT *, 100 * count(*) OVER (w ORDER BY ms) AS covered, count(*) OVER w AS n
          FROM lags WINDOW w AS (PARTITION BY dt, vc))
    GROUP BY dt, vc"""

PAYLOAD_FIELDS = f"""
    WITH {CHANGES_CTES}
    SELECT source_table, field,
           CASE coalesce(json_type(data -> field), 'NULL')
               WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
               WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
           count(*) AS message_ct, min(seq) AS first_seq, max(seq) AS last_seq
    FROM (SELECT *, unnest(json_keys(data)) AS field FROM changes) GROUP BY 1, 2, 3"""
