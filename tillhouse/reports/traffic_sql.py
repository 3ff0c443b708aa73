"""DuckDB queries for the traffic reports."""

from tillhouse.plans.layers_sql import MARKED_VIEWS_CTE
from tillhouse.plans.shared_sql import VIEWS_CTE, parse_id, safe_divide, total

VISITOR_CUBE = f"""
    WITH {VIEWS_CTE}
    SELECT dt, grouping(vc, ch, ar, is_new)::INT AS rolled_up, vc, ch, ar, is_new,
           count(*) AS pv_ct, count(*) FILTER (is_entry) AS sv_ct,
           count(DISTINCT mid) AS device_ct, {total("during_time")} AS dur_sum
    FROM views GROUP BY dt, CUBE (vc, ch, ar, is_new)"""

HOURLY_NEW_RETURNING = f"""
    WITH {VIEWS_CTE}, {MARKED_VIEWS_CTE}
    SELECT date_trunc('hour', epoch_ms(ts)) AS hour_start,
           if(dt = first_dt, 'new', 'returning') AS visitor_type, count(DISTINCT mid) AS device_ct,
           count(*) AS pv_ct, count(*) FILTER (is_entry) AS sv_ct, count(bounce) AS uj_ct,
           {safe_divide("uj_ct", "sv_ct")} AS bounce_rate, avg(during_time) AS mean_dwell_ms
    FROM (SELECT *, min(dt) OVER (PARTITION BY mid) AS first_dt FROM marked) GROUP BY 1, 2"""

RETENTION_COHORTS = f"""
    WITH {VIEWS_CTE},
    cohorts AS (SELECT mid, min(dt) AS cohort_dt FROM views GROUP BY mid),
    sizes AS (SELECT cohort_dt, count(*) AS cohort_size FROM cohorts GROUP BY 1)
    SELECT cohort_dt, (dt - cohort_dt)::INT AS day_offset, cohort_size,
           count(DISTINCT mid) AS active_ct, active_ct / cohort_size AS retention
    FROM views JOIN cohorts USING (mid) JOIN sizes USING (cohort_dt) GROUP BY 1, 2, 3"""

ROLLING_ACTIVE_DEVICES = f"""
    WITH {VIEWS_CTE}
    SELECT d.dt, d.ar, count(DISTINCT mid) FILTER (v.dt = d.dt) AS daily_ct,
           count(DISTINCT mid) AS weekly_ct, daily_ct / weekly_ct AS stickiness
    FROM (SELECT DISTINCT dt, ar FROM views) d
    JOIN views v ON v.ar IS NOT DISTINCT FROM d.ar AND v.dt BETWEEN d.dt - 6 AND d.dt
    GROUP BY 1, 2"""

CRAWLER_DEVICES = f"""
    WITH {VIEWS_CTE}
    SELECT mid, max(n) AS peak_load, first(ts ORDER BY n DESC, ts) AS peak_ts, count(*) AS pv_ct,
           count(DISTINCT uid) AS user_ct
    FROM (SELECT *, count(*) OVER (PARTITION BY mid ORDER BY ts
                                   RANGE BETWEEN 59999 PRECEDING AND CURRENT ROW) AS n FROM views)
    GROUP BY mid HAVING peak_load >= 30"""

TRAFFIC_SPIKES = f"""
    WITH {VIEWS_CTE},
    minutes AS (SELECT ch, ts // 60000 AS m, count(*) AS n FROM views GROUP BY 1, 2)
    SELECT a.ch, epoch_ms(a.m * 60000) AS minute_start, a.n AS pv_ct, {total("b.n")} AS prior_ct,
           {safe_divide("a.n", "prior_ct / 60")} AS ratio
    FROM minutes a
    LEFT JOIN minutes b ON a.ch IS NOT DISTINCT FROM b.ch AND b.m BETWEEN a.m - 60 AND a.m - 1
    WHERE a.n >= 10 GROUP BY a.ch, a.m, a.n HAVING 12 * a.n > prior_ct"""

IDENTITY_GROUPS = f"""
    WITH RECURSIVE sign_ins AS (
        SELECT DISTINCT common.mid, {parse_id("common.uid")} AS uid FROM page_log
        WHERE common.mid IS NOT NULL),
    devices AS (SELECT mid, count(uid) > 5 AS shared FROM sign_ins GROUP BY mid),
    links AS (SELECT mid, uid FROM sign_ins JOIN devices USING (mid) WHERE NOT shared),
    reach(mid, other) AS (
        SELECT mid, mid FROM devices
        UNION
        SELECT r.mid, b.mid
        FROM reach r JOIN links a ON a.mid = r.other JOIN links b ON b.uid = a.uid)
    SELECT d.mid, shared, min(other) AS group_mid, count(DISTINCT other) AS device_ct,
           count(DISTINCT uid) AS user_ct
    FROM devices d JOIN reach r ON r.mid = d.mid LEFT JOIN links l ON l.mid = r.other
    GROUP BY 1, 2"""
