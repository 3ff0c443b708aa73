"""DuckDB queries for the sales reports."""

from tillhouse.plans.shared_sql import (
    DISPLAYS_CTE,
    TIMED_ORDERS_CTE,
    date_from_ms,
    money_total,
    parse_id,
    safe_divide,
    parse_timestamp_ms,
    total,
)

DAILY_PROVINCE_RANKING = f"""
    WITH {TIMED_ORDERS_CTE},
    days AS (
        SELECT dt, province_id, count(*) AS order_ct, count(DISTINCT user_id) AS buyer_ct,
               {money_total("total_amount")} AS amount
        FROM timed_orders GROUP BY 1, 2)
    SELECT d.dt, d.province_id, p.name AS province_name, d.order_ct, d.buyer_ct, d.amount,
           (rank() OVER (PARTITION BY d.dt ORDER BY d.amount DESC))::INT AS place,
           {safe_divide("d.amount", "sum(d.amount) OVER (PARTITION BY d.dt)")} AS share,
           d.amount - coalesce(y.amount, 0) AS day_change,
           sum(d.amount) OVER (PARTITION BY d.province_id ORDER BY d.dt) AS running_amount
    FROM days d
    LEFT JOIN days y ON y.province_id IS NOT DISTINCT FROM d.province_id AND y.dt = d.dt - 1
    LEFT JOIN base_dim p ON p.dim = 'province' AND p.id = d.province_id"""

PRODUCT_ROLLUP = f"""
    SELECT (3 - bit_count(grouping(category3_id, tm_id, spu_id)))::INT AS depth,
           category3_id, tm_id, spu_id, count(*) AS line_ct, count(DISTINCT order_id) AS order_ct,
           {total("sku_num")} AS sku_num, {money_total("split_total_amount")} AS amount
    FROM (SELECT DISTINCT * FROM order_detail) d LEFT JOIN sku_info s ON s.id = d.sku_id
    GROUP BY ROLLUP (category3_id, tm_id, spu_id) HAVING line_ct > 0"""

TOP_SKUS_PER_CATEGORY = f"""
    WITH sold AS (
        SELECT {date_from_ms(parse_timestamp_ms("create_time"))} AS dt, sku_id,
               {money_total("split_total_amount")} AS amount
        FROM (SELECT DISTINCT * FROM order_detail)
        WHERE sku_id IS NOT NULL AND dt IS NOT NULL GROUP BY 1, 2)
    SELECT dt, category3_id, c.name AS category3_name,
           (row_number() OVER (shelf ORDER BY amount DESC, sku_id))::INT AS place, sku_id, sku_name,
           amount, {safe_divide("amount", "sum(amount) OVER shelf")} AS share
    FROM sold LEFT JOIN sku_info s ON s.id = sku_id
    LEFT JOIN base_dim c ON c.dim = 'category3' AND c.id = s.category3_id
    WINDOW shelf AS (PARTITION BY dt, category3_id) QUALIFY place <= 3"""

SKU_CONVERSION = f"""
    WITH {DISPLAYS_CTE},
    counts AS (
        SELECT s.id AS sku_id,
            (SELECT count(*) FROM displays
             WHERE item_type = 'sku_id' AND {parse_id("item")} = s.id) AS display_ct,
            (SELECT count(*) FROM page_log
             WHERE page.page_id = 'good_detail' AND {parse_id("page.item")} = s.id) AS click_ct,
            (SELECT count(DISTINCT a.id) FROM sku_action a
             WHERE topic = 'favor' AND a.sku_id = s.id) AS favor_ct,
            (SELECT count(DISTINCT a.id) FROM sku_action a
             WHERE topic = 'cart' AND a.sku_id = s.id) AS cart_ct,
            (SELECT count(DISTINCT order_id) FROM order_detail d WHERE d.sku_id = s.id) AS order_ct,
            (SELECT count(DISTINCT order_id) FROM order_detail d SEMI JOIN payment_info
             USING (order_id) WHERE d.sku_id = s.id) AS paid_order_ct
        FROM sku_info s)
    SELECT *, {safe_divide("click_ct", "display_ct")} AS click_rate,
           {safe_divide("order_ct", "click_ct")} AS order_rate
    FROM counts"""

BRAND_REFUNDS_REVIEWS = f"""
    WITH brands AS (
        SELECT tm_id, t.name AS tm_name, {money_total("split_total_amount")} AS order_amount,
               {money_total("if(topic = 'refund', refund_amount, 0)")} AS refund_amount,
               count(*) FILTER (topic = 'comment') AS comment_ct,
               count(*) FILTER (topic = 'comment' AND appraise IN ('1204', '1205'))
                   AS good_comment_ct
        FROM (SELECT DISTINCT * FROM order_detail UNION ALL BY NAME
              SELECT DISTINCT * FROM sku_action WHERE topic IN ('refund', 'comment')) e
        LEFT JOIN sku_info s ON s.id = e.sku_id
        LEFT JOIN base_dim t ON t.dim = 'trademark' AND t.id = s.tm_id
        GROUP BY 1, 2)
    SELECT *, {safe_divide("refund_amount", "order_amount")} AS refund_rate,
           {safe_divide("good_comment_ct", "comment_ct")} AS good_rate
    FROM brands"""

_BASKET_ITEMS_CTE = """
    items AS (SELECT DISTINCT order_id, sku_id FROM order_detail
              WHERE order_id IS NOT NULL AND sku_id IS NOT NULL)"""

BOUGHT_TOGETHER = f"""
    WITH {_BASKET_ITEMS_CTE}, counted AS (SELECT *, count(*) OVER (PARTITION BY sku_id) AS n FROM items)
    SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS pair_ct, a.n AS a_ct, b.n AS b_ct,
           pair_ct / a.n AS confidence_ab, pair_ct / b.n AS confidence_ba,
           count(*) * (SELECT count(DISTINCT order_id) FROM items) / (a.n * b.n) AS lift
    FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.sku_id < b.sku_id
    GROUP BY a.sku_id, b.sku_id, a.n, b.n HAVING pair_ct >= 3"""

FREQUENT_BASKETS = f"""
    WITH RECURSIVE {_BASKET_ITEMS_CTE},
    found(skus, order_id) AS (
        SELECT [sku_id], order_id FROM items
        UNION ALL
        SELECT list_append(skus, sku_id), order_id
        FROM found JOIN items USING (order_id) WHERE sku_id > skus[-1]
        QUALIFY count(*) OVER (PARTITION BY skus, sku_id) >= 5),
    bundles AS (SELECT skus, count(*) AS basket_ct FROM found WHERE len(skus) > 1 GROUP BY skus)
    SELECT array_to_string(skus, ',') AS sku_ids, len(skus)::INT AS sku_ct, basket_ct,
           NOT EXISTS (SELECT 1 FROM bundles larger WHERE len(larger.skus) > len(b.skus)
                       AND list_has_all(larger.skus, b.skus)) AS maximal
    FROM bundles b"""
