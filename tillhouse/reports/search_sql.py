"""DuckDB queries for the search reports."""

from tillhouse.plans.shared_sql import (
    SEARCHES_CTE,
    VIEWS_CTE,
    date_from_ms,
    parse_id,
    safe_divide,
    segmentation_ctes,
)

KEYWORD_LEADERBOARD = f"""
    WITH RECURSIVE {SEARCHES_CTE}, {segmentation_ctes("SELECT text FROM searches")},
    days AS (
        SELECT {date_from_ms("ts")} AS dt, word, count(DISTINCT seq) AS n, count(DISTINCT mid) AS device_ct
        FROM searches JOIN words USING (text) WHERE ts IS NOT NULL GROUP BY 1, 2)
    SELECT d.dt, (row_number() OVER (PARTITION BY d.dt ORDER BY d.n DESC, d.word))::INT AS place,
           d.word AS keyword, d.n AS search_ct, d.device_ct, coalesce(y.n, 0) AS previous_ct
    FROM days d LEFT JOIN days y ON y.word = d.word AND y.dt = d.dt - 1 QUALIFY place <= 20"""

KEYWORD_SUPPLY_GAPS = f"""
    WITH RECURSIVE {SEARCHES_CTE},
    {segmentation_ctes("SELECT text FROM searches UNION SELECT sku_name FROM sku_info")}
    SELECT word AS keyword, search_ct, coalesce(n, 0) AS sku_ct,
           {safe_divide("search_ct", "n")} AS searches_per_sku
    FROM (SELECT word, count(DISTINCT seq) AS search_ct
          FROM searches JOIN words USING (text) GROUP BY word)
    LEFT JOIN (SELECT word, count(DISTINCT id) AS n
               FROM sku_info JOIN words ON text = sku_name GROUP BY word) USING (word)"""

SEARCH_CLICK_THROUGH = rf"""
    WITH {VIEWS_CTE},
    followed AS (
        SELECT page_id,
               array_to_string(regexp_extract_all(lower(item), '[\p{{L}}\p{{N}}]+'), ' ') AS phrase,
               if(lead(page_id) OVER w = 'good_detail' AND lead(ts) OVER w - ts <= 60000,
                  lead({parse_id("item")}) OVER w, NULL) AS sku_id
        FROM views WINDOW w AS (PARTITION BY mid ORDER BY ts, seq))
    SELECT phrase, count(*) AS search_ct, count(sku_id) AS clicked_ct,
           clicked_ct / search_ct AS click_rate, first(sku_id ORDER BY n DESC, sku_id) AS top_sku_id
    FROM (SELECT *, count(sku_id) OVER (PARTITION BY phrase, sku_id) AS n FROM followed
          WHERE page_id = 'good_list' AND phrase <> '')
    GROUP BY phrase"""

NEW_WORD_CANDIDATES = f"""
    WITH RECURSIVE {SEARCHES_CTE}, {segmentation_ctes("SELECT text FROM searches")}
    SELECT a.word || b.word AS candidate, count(DISTINCT seq) AS search_ct,
           count(DISTINCT s.text) AS phrase_ct, count(DISTINCT mid) AS device_ct
    FROM words a
    JOIN words b ON b.text = a.text AND b.run_no = a.run_no AND b.pos = a.pos + 1
    JOIN searches s ON s.text = a.text
    WHERE length(b.word) = 1 GROUP BY 1 HAVING search_ct >= 3"""
