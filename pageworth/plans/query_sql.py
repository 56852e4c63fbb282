"""DuckDB SQL stating what the named queries return, over the raw tables as views.

This is the page-value job written the plain way: one window per user for
reload removal, one per visit for the running sum, and equality joins with
a range filter.  Tests run it next to the Spark plans, which split hot keys
and share work, and compare the results.  Times use the fixed +3 hour Moscow
offset that holds throughout the logged period.
"""

from __future__ import annotations

# Moscow offset from UTC, in seconds, for the logged period (no daylight saving).
MOSCOW_OFFSET_SECONDS = 3 * 3600


def _epoch(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN CAST(date_diff('second', TIMESTAMP '1970-01-01 00:00:00', try_strptime({col}, '%Y-%m-%d %H:%M:%S')) "
            f"AS BIGINT) - {MOSCOW_OFFSET_SECONDS} END")


PATH_SQL = "CASE WHEN request IS NULL THEN NULL WHEN starts_with(request, '/') THEN regexp_extract(request, '^[^?#]*', 0) ELSE '' END"

CLASSIFY_SQL = """
  SELECT *,
    CASE WHEN starts_with(path, '/product') AND p1 <> '' THEN 1
         WHEN starts_with(path, '/catalog/') AND p2 <> '' THEN 2
         WHEN starts_with(path, '/catalog/') AND p3 <> '' THEN 3
         WHEN starts_with(path, '/offer/') THEN 4
         WHEN starts_with(path, '/collections/') THEN 5
         WHEN starts_with(path, '/brands/') THEN 6
         WHEN starts_with(path, '/articles/') THEN 7 END AS page_type,
    CASE WHEN starts_with(path, '/product') AND p1 <> '' THEN p1
         WHEN starts_with(path, '/catalog/') AND p2 <> '' THEN p2
         WHEN starts_with(path, '/catalog/') AND p3 <> '' THEN p3
         WHEN starts_with(path, '/offer/') THEN substr(path, 8)
         WHEN starts_with(path, '/collections/') THEN substr(path, 14)
         WHEN starts_with(path, '/brands/') THEN substr(path, 9)
         WHEN starts_with(path, '/articles/') THEN substr(path, 11) END AS page_id
  FROM (SELECT *, regexp_extract(path, '^/product(?s:.*)/([0-9]+)', 1) AS p1,
                  regexp_extract(path, '^/catalog/([0-9]+)/list', 1) AS p2,
                  regexp_extract(path, '^/catalog/([0-9]+)', 1) AS p3
        FROM (SELECT *, """ + PATH_SQL + """ AS path FROM {source}))
"""


def base_ctes(start: str = "2016-10-31", end: str = "2016-12-02", visits_end: str = "2016-12-01",
              lead: int = 60, page_id: str | None = None) -> str:
    """The job's stages as CTEs: access_views, classified, dedup, cpa, cpc, visits, timeline, scored, vpv, stats."""
    window = f"day BETWEEN DATE '{start}' AND DATE '{end}'"
    page_cut = f"AND page_id = '{page_id}'" if page_id is not None else ""
    return f"""
access_views AS (
  SELECT day, eventtime, request, user_id FROM access_log
  WHERE {window} AND status = '200' AND user_id IS NOT NULL AND user_id <> ''),
classified AS (
  SELECT user_id, {_epoch('eventtime')} AS access_time, request, page_type, page_id
  FROM ({CLASSIFY_SQL.format(source='access_views')}) WHERE page_type IS NOT NULL {page_cut}),
dedup AS (
  SELECT user_id, access_time, request, page_type, page_id FROM (
    SELECT *, lag(page_type) OVER w AS prev_type, lag(page_id) OVER w AS prev_id FROM classified
    WINDOW w AS (PARTITION BY user_id ORDER BY access_time ASC NULLS FIRST, page_type, page_id, request))
  WHERE prev_type IS NULL OR prev_type <> page_type OR prev_id <> page_id),
cpa AS (
  SELECT day, cookie AS user_id, {_epoch('eventtime')} AS click_time,
         offer_price * fee * CAST(0.05 AS DOUBLE) AS price
  FROM cpa_clicks
  WHERE {window} AND coalesce(filter, 0) = 0 AND state = 1 AND coalesce(type_id, 0) = 0
    AND cookie IS NOT NULL AND cookie <> ''),
cpc AS (
  SELECT day, cookie AS user_id, {_epoch('eventtime')} AS click_time,
         price * CAST(30 AS DOUBLE) / CAST(100 AS DOUBLE) AS price
  FROM cpc_clicks
  WHERE {window} AND coalesce(filter, 0) = 0 AND state = 1 AND cookie IS NOT NULL AND cookie <> ''),
visits_clean AS (
  SELECT visit_id, user_id, utc_start_time AS visit_start_time, duration AS visit_duration, day AS visit_day
  FROM visits WHERE day BETWEEN DATE '{start}' AND DATE '{visits_end}' AND user_id IS NOT NULL AND user_id <> ''),
att_cpa AS (
  SELECT v.visit_id, v.visit_start_time, v.visit_duration, v.user_id, 'cpa click' AS event,
         c.click_time AS event_time, c.price, CAST(NULL AS VARCHAR) AS request,
         CAST(NULL AS INTEGER) AS page_type, CAST(NULL AS VARCHAR) AS page_id, v.visit_day
  FROM visits_clean v JOIN cpa c ON v.user_id = c.user_id
   AND c.click_time >= v.visit_start_time AND c.click_time < v.visit_start_time + v.visit_duration),
att_cpc AS (
  SELECT v.visit_id, v.visit_start_time, v.visit_duration, v.user_id, 'cpc click' AS event,
         c.click_time AS event_time, c.price, CAST(NULL AS VARCHAR) AS request,
         CAST(NULL AS INTEGER) AS page_type, CAST(NULL AS VARCHAR) AS page_id, v.visit_day
  FROM visits_clean v JOIN cpc c ON v.user_id = c.user_id
   AND c.click_time >= v.visit_start_time AND c.click_time < v.visit_start_time + v.visit_duration),
att_views AS (
  SELECT v.visit_id, v.visit_start_time, v.visit_duration, v.user_id, 'access' AS event,
         d.access_time AS event_time, CAST(0.0 AS DOUBLE) AS price, d.request, d.page_type, d.page_id, v.visit_day
  FROM visits_clean v JOIN dedup d ON v.user_id = d.user_id
   AND d.access_time >= v.visit_start_time - {int(lead)} AND d.access_time < v.visit_start_time + v.visit_duration),
timeline AS (SELECT * FROM att_cpa UNION ALL SELECT * FROM att_cpc UNION ALL SELECT * FROM att_views),
scored AS (
  SELECT *, sum(price) OVER (PARTITION BY visit_id ORDER BY event_time DESC
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pre_cpm
  FROM timeline),
vpv AS (
  SELECT visit_id, page_type, page_id, any_value(visit_day) AS visit_day, avg(pre_cpm) AS cpm_visit
  FROM scored WHERE event = 'access' GROUP BY visit_id, page_type, page_id),
stats AS (
  SELECT page_type, page_id, avg(cpm_visit) AS cpm, count(*) AS n, stddev_samp(cpm_visit) AS sd
  FROM vpv GROUP BY page_type, page_id)
"""


TIMELINE_COLS = "visit_id, visit_start_time, visit_duration, user_id, event, event_time, price, request, page_type, page_id"
AUDIT_DAY = "2016-11-20"


def _with(body: str, **kw) -> str:
    return "WITH " + base_ctes(**kw) + body


# The drill-down target chosen by default: the most viewed page id of the audit day.
_TOP_PAGE = f"""
WITH day_views AS (
  SELECT page_id FROM ({CLASSIFY_SQL.format(source="(SELECT * FROM access_log WHERE day = DATE '" + AUDIT_DAY + "' AND status = '200' AND user_id IS NOT NULL AND user_id <> '')")})
  WHERE page_type IS NOT NULL)
SELECT page_id FROM day_views GROUP BY page_id ORDER BY count(*) DESC, page_id ASC LIMIT 1
"""


def _audit_sql() -> str:
    ctes = base_ctes(AUDIT_DAY, AUDIT_DAY, AUDIT_DAY, page_id="@@PAGE@@")
    ctes = ctes.replace("page_id = '@@PAGE@@'", f"page_id = ({_TOP_PAGE})")
    return ("WITH " + ctes + f""", viewed AS (SELECT DISTINCT visit_id FROM timeline WHERE event = 'access')
SELECT {TIMELINE_COLS} FROM timeline WHERE visit_id IN (SELECT visit_id FROM viewed)
ORDER BY visit_start_time, visit_id, event_time, event, page_type NULLS FIRST, page_id NULLS FIRST, request NULLS FIRST, price NULLS FIRST""")


def _page_id_views_sql() -> str:
    ctes = base_ctes(AUDIT_DAY, AUDIT_DAY, AUDIT_DAY, page_id="@@PAGE@@")
    ctes = ctes.replace("page_id = '@@PAGE@@'", f"page_id = ({_TOP_PAGE})")
    return "WITH " + ctes + " SELECT user_id, access_time, request, page_type, page_id FROM classified"


def _list_body(col: str) -> str:
    return f"trim(regexp_replace(regexp_replace(trim({col}), '^\\[', ''), '\\]$', ''))"


PARSED_LINES = f"""
parts AS (SELECT string_split(line, chr(9)) AS p, line FROM stat_lines),
parsed AS (
  SELECT TRY_CAST(p[1] AS INTEGER) AS page_type, p[2] AS page_id, TRY_CAST(p[3] AS DOUBLE) AS cpm,
         TRY_CAST(p[4] AS BIGINT) AS n, TRY_CAST(p[5] AS DOUBLE) AS sd,
         CASE WHEN {_list_body("array_to_string(p[6:], chr(9))")} = '' THEN CAST([] AS DOUBLE[])
              ELSE list_transform(string_split({_list_body("array_to_string(p[6:], chr(9))")}, ','),
                                  lambda x: TRY_CAST(trim(x) AS DOUBLE)) END AS cpms
  FROM parts)
"""


def _interp(p: float) -> str:
    pos = f"({p} * (len(cpms) - 1))"
    lo = f"CAST(floor({pos}) AS INTEGER)"
    hi = f"CAST(ceil({pos}) AS INTEGER)"
    s = "list_sort(cpms)"
    return f"CASE WHEN len(cpms) > 0 THEN {s}[{lo} + 1] + ({pos} - {lo}) * ({s}[{hi} + 1] - {s}[{lo} + 1]) END"


QUERY_SQL: dict[str, str] = {
    "access_views": _with("SELECT day, eventtime, request, user_id FROM access_views"),
    "request_paths": f"SELECT DISTINCT request, {PATH_SQL} AS path FROM access_log WHERE request IS NOT NULL",
    "event_times_utc": f"""SELECT eventtime, {_epoch('eventtime')} AS utc_seconds FROM (
        SELECT eventtime FROM access_log UNION SELECT eventtime FROM cpc_clicks UNION SELECT eventtime FROM cpa_clicks)
        WHERE eventtime IS NOT NULL""",
    "classified_views": _with("SELECT * FROM classified"),
    "deduplicated_views": _with("SELECT * FROM dedup"),
    "cpa_click_revenue": _with("SELECT * FROM cpa"),
    "cpc_click_revenue": _with("SELECT * FROM cpc"),
    "clean_visits": _with("SELECT visit_id, user_id, visit_start_time, visit_duration FROM visits_clean"),
    "page_id_views": _page_id_views_sql(),
    "attach_cpa_clicks": _with("SELECT visit_id, visit_start_time, visit_duration, user_id, event, event_time, price FROM att_cpa"),
    "attach_cpc_clicks": _with("SELECT visit_id, visit_start_time, visit_duration, user_id, event, event_time, price FROM att_cpc"),
    "attach_page_views": _with(f"SELECT {TIMELINE_COLS} FROM att_views"),
    "visit_timeline": _with(f"SELECT {TIMELINE_COLS} FROM timeline"),
    "ordered_timeline": _with(f"SELECT {TIMELINE_COLS} FROM timeline ORDER BY visit_start_time, visit_id, event_time, event, page_type NULLS FIRST, page_id NULLS FIRST, request NULLS FIRST, price NULLS FIRST"),
    "viewed_visit_ids": _with("SELECT DISTINCT visit_id FROM timeline WHERE event = 'access'"),
    "visits_with_page_views": _with(
        f"SELECT {TIMELINE_COLS} FROM timeline WHERE visit_id IN (SELECT visit_id FROM timeline WHERE event = 'access')"),
    "downstream_revenue": _with(f"SELECT {TIMELINE_COLS}, pre_cpm FROM scored"),
    "page_audit": _audit_sql(),
    "visit_page_value": _with("SELECT visit_id, page_type, page_id, cpm_visit FROM vpv"),
    "page_value_stats": _with("SELECT * FROM stats"),
    "page_value_samples": _with("SELECT page_type, page_id, list_sort(list(cpm_visit)) AS cpms FROM vpv GROUP BY page_type, page_id"),
    "monetized_visit_counts": _with(
        "SELECT page_type, page_id, count(*) AS n, count(*) FILTER (WHERE cpm_visit > 0) AS n_gtz FROM vpv GROUP BY page_type, page_id"),
    "supported_pages": _with("SELECT * FROM stats WHERE cpm > 0 AND n > 1000"),
    "daily_page_values": _with("""SELECT visit_day AS day, page_type, page_id, avg(cpm_visit) AS cpm, count(*) AS n,
        stddev_samp(cpm_visit) AS sd FROM vpv GROUP BY visit_day, page_type, page_id"""),
    "page_type_values": _with("""SELECT page_type, count(DISTINCT page_id) AS pages, count(*) AS n,
        count(DISTINCT visit_id) AS visits, avg(cpm_visit) AS cpm, stddev_samp(cpm_visit) AS sd FROM vpv GROUP BY page_type"""),
    "top_pages_by_value": _with("""SELECT page_type, CAST(rank AS INTEGER) AS rank, page_id, cpm, n FROM (
        SELECT *, row_number() OVER (PARTITION BY page_type ORDER BY cpm DESC, n DESC, page_id ASC) AS rank
        FROM stats WHERE cpm > 0 AND n > 1000) WHERE rank <= 10"""),
    "page_value_by_click_kind": _with("""SELECT page_type, page_id, avg(v_cpa) AS cpm_cpa, avg(v_cpc) AS cpm_cpc, count(*) AS n FROM (
        SELECT visit_id, page_type, page_id, avg(pre_cpa) AS v_cpa, avg(pre_cpc) AS v_cpc FROM (
          SELECT *, sum(CASE WHEN event = 'cpa click' THEN price ELSE 0.0 END) OVER w AS pre_cpa,
                    sum(CASE WHEN event = 'cpc click' THEN price ELSE 0.0 END) OVER w AS pre_cpc
          FROM timeline
          WINDOW w AS (PARTITION BY visit_id ORDER BY event_time DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
        WHERE event = 'access' GROUP BY visit_id, page_type, page_id) GROUP BY page_type, page_id"""),
    "lead_sensitivity": " UNION ALL ".join(
        f"SELECT * FROM ({_with(f'SELECT CAST({lead} AS INTEGER) AS lead, page_type, page_id, cpm, n, sd FROM stats', lead=lead)})"
        for lead in (0, 30, 60, 120)),
    "window_comparison": f"""
        SELECT coalesce(a.page_type, b.page_type) AS page_type, coalesce(a.page_id, b.page_id) AS page_id,
               a.cpm AS cpm_a, a.n AS n_a, b.cpm AS cpm_b, b.n AS n_b, b.cpm - a.cpm AS delta
        FROM ({_with('SELECT * FROM stats', start='2016-10-31', end='2016-11-15', visits_end='2016-11-14')}) a
        FULL OUTER JOIN ({_with('SELECT * FROM stats', start='2016-11-16', end='2016-12-02', visits_end='2016-12-01')}) b
        ON a.page_type = b.page_type AND a.page_id = b.page_id""",
    "access_quarantine": f"""SELECT day, eventtime, request, user_id, status,
        CASE WHEN status IS NULL OR status <> '200' THEN 'status'
             WHEN user_id IS NULL OR user_id = '' THEN 'no_user'
             WHEN page_type IS NULL THEN 'no_page' END AS reason
        FROM ({CLASSIFY_SQL.format(source="(SELECT * FROM access_log WHERE day BETWEEN DATE '2016-10-31' AND DATE '2016-12-02')")})
        WHERE status IS NULL OR status <> '200' OR user_id IS NULL OR user_id = '' OR page_type IS NULL""",
    "click_quarantine": """SELECT * FROM (
        SELECT 'cpa' AS kind, day, eventtime, cookie,
          CASE WHEN coalesce(filter, 0) <> 0 THEN 'fraud' WHEN state IS NULL OR state <> 1 THEN 'staff'
               WHEN coalesce(type_id, 0) <> 0 THEN 'not_cart' WHEN cookie IS NULL OR cookie = '' THEN 'no_cookie' END AS reason
        FROM cpa_clicks WHERE day BETWEEN DATE '2016-10-31' AND DATE '2016-12-02'
        UNION ALL
        SELECT 'cpc' AS kind, day, eventtime, cookie,
          CASE WHEN coalesce(filter, 0) <> 0 THEN 'fraud' WHEN state IS NULL OR state <> 1 THEN 'staff'
               WHEN cookie IS NULL OR cookie = '' THEN 'no_cookie' END AS reason
        FROM cpc_clicks WHERE day BETWEEN DATE '2016-10-31' AND DATE '2016-12-02') WHERE reason IS NOT NULL""",
    "log_day_profile": " UNION ALL ".join(f"""
        SELECT '{t}' AS log, day, CAST(sum(c) AS BIGINT) AS rows,
               CAST(sum(CASE WHEN coalesce(TRY_CAST(try_strptime(substr(eventtime, 1, 10), '%Y-%m-%d') AS DATE) = day, false)
                             THEN 0 ELSE c END) AS BIGINT) AS late_rows,
               CAST(sum(c) - count(*) AS BIGINT) AS repeated_rows
        FROM (SELECT *, count(*) AS c FROM {t} GROUP BY ALL) GROUP BY day""" for t in ("access_log", "cpc_clicks", "cpa_clicks")),
    "unclassified_paths": _with(f"""SELECT path, count(*) AS views, count(DISTINCT user_id) AS users
        FROM ({CLASSIFY_SQL.format(source='access_views')}) WHERE page_type IS NULL GROUP BY path"""),
    "reload_rates": _with("""SELECT c.page_type, c.views, coalesce(d.kept, 0) AS kept, 1 - coalesce(d.kept, 0) / c.views AS reload_share
        FROM (SELECT page_type, count(*) AS views FROM classified GROUP BY page_type) c
        LEFT JOIN (SELECT page_type, count(*) AS kept FROM dedup GROUP BY page_type) d ON c.page_type = d.page_type"""),
    "visits_without_views": _with("""SELECT v.visit_id, v.user_id,
        (SELECT count(*) FROM att_cpa a WHERE a.visit_id = v.visit_id) AS cpa_clicks,
        (SELECT count(*) FROM att_cpc a WHERE a.visit_id = v.visit_id) AS cpc_clicks,
        coalesce((SELECT sum(price) FROM timeline t WHERE t.visit_id = v.visit_id AND t.event <> 'access'), 0.0) AS revenue
        FROM visits_clean v WHERE v.visit_id NOT IN (SELECT visit_id FROM timeline WHERE event = 'access')"""),
    "unattributed_clicks": _with("""SELECT kind, day, count(*) AS clicks, coalesce(sum(price), 0.0) AS revenue FROM (
        SELECT 'cpa' AS kind, * FROM cpa UNION ALL SELECT 'cpc' AS kind, * FROM cpc) c
        WHERE NOT EXISTS (SELECT 1 FROM visits_clean v WHERE v.user_id = c.user_id
                          AND c.click_time >= v.visit_start_time AND c.click_time < v.visit_start_time + v.visit_duration)
        GROUP BY kind, day"""),
    "daily_click_revenue": _with("""SELECT kind, day, count(*) AS clicks, coalesce(sum(price), 0.0) AS revenue FROM (
        SELECT 'cpa' AS kind, * FROM cpa UNION ALL SELECT 'cpc' AS kind, * FROM cpc) GROUP BY kind, day"""),
    "early_view_offsets": _with("""SELECT CAST(v.visit_start_time - d.access_time AS INTEGER) AS offset, count(*) AS pairs
        FROM visits_clean v JOIN dedup d ON v.user_id = d.user_id
         AND d.access_time >= v.visit_start_time - 300 AND d.access_time < v.visit_start_time
        GROUP BY 1"""),
    "parsed_sample_lines": "WITH " + PARSED_LINES + " SELECT * FROM parsed",
    "sample_percentiles": "WITH " + PARSED_LINES + f""" SELECT page_type, page_id, CAST(len(cpms) AS INTEGER) AS k,
        {_interp(0.5)} AS bootstrap_mean, {_interp(0.025)} AS left_border, {_interp(0.975)} AS right_border FROM parsed""",
    "sample_list_sizes": f"""SELECT split_part(line, chr(9), 1) AS key,
        CAST(CASE WHEN {_list_body("substr(line, strpos(line, chr(9)) + 1)")} = '' THEN 0
             ELSE len(string_split({_list_body("substr(line, strpos(line, chr(9)) + 1)")}, ',')) END AS INTEGER) AS size,
        'sizes' AS tag FROM list_lines""",
    "attributed_revenue_share": _with("""
        SELECT kind, day, count(*) AS clicks, coalesce(sum(price), 0.0) AS revenue,
               coalesce(sum(price) FILTER (WHERE in_visit), 0.0) AS in_visit_revenue,
               coalesce(sum(price) FILTER (WHERE in_viewed), 0.0) AS viewed_visit_revenue,
               CASE WHEN coalesce(sum(price), 0.0) <> 0
                    THEN coalesce(sum(price) FILTER (WHERE in_viewed), 0.0) / coalesce(sum(price), 0.0) END AS viewed_share
        FROM (
          SELECT c.*,
            EXISTS (SELECT 1 FROM visits_clean v WHERE v.user_id = c.user_id AND c.click_time >= v.visit_start_time
                    AND c.click_time < v.visit_start_time + v.visit_duration) AS in_visit,
            EXISTS (SELECT 1 FROM visits_clean v WHERE v.user_id = c.user_id AND c.click_time >= v.visit_start_time
                    AND c.click_time < v.visit_start_time + v.visit_duration
                    AND v.visit_id IN (SELECT visit_id FROM timeline WHERE event = 'access')) AS in_viewed
          FROM (SELECT 'cpa' AS kind, * FROM cpa UNION ALL SELECT 'cpc' AS kind, * FROM cpc) c)
        GROUP BY kind, day"""),
    "page_value_by_entry_page": _with("""
        SELECT page_type, page_id,
               avg(cpm_visit) FILTER (WHERE is_entry) AS cpm_entry, count(*) FILTER (WHERE is_entry) AS n_entry,
               avg(cpm_visit) FILTER (WHERE NOT is_entry) AS cpm_other, count(*) FILTER (WHERE NOT is_entry) AS n_other
        FROM (
          SELECT v.*, (v.page_type = f.page_type AND v.page_id = f.page_id) AS is_entry
          FROM vpv v JOIN (
            SELECT visit_id, page_type, page_id FROM (
              SELECT visit_id, page_type, page_id, row_number() OVER (
                PARTITION BY visit_id ORDER BY access_time, page_type, page_id, request) AS rn
              FROM visits_clean v JOIN classified c ON v.user_id = c.user_id
               AND c.access_time >= v.visit_start_time - 60
               AND c.access_time < v.visit_start_time + v.visit_duration) WHERE rn = 1) f
          ON v.visit_id = f.visit_id)
        GROUP BY page_type, page_id"""),
    "visit_duration_profile": _with("""
        SELECT band, CAST(band_start AS BIGINT) AS band_start, count(*) AS visits,
               count(*) FILTER (WHERE coalesce(views, 0) > 0) AS visits_with_views,
               CAST(sum(coalesce(views, 0)) AS BIGINT) AS views,
               CAST(sum(coalesce(cpa_clicks, 0)) AS BIGINT) AS cpa_clicks,
               CAST(sum(coalesce(cpc_clicks, 0)) AS BIGINT) AS cpc_clicks,
               coalesce(sum(revenue), 0.0) AS revenue
        FROM (
          SELECT v.visit_id,
            CASE WHEN v.visit_duration >= 7200 THEN '2h+' WHEN v.visit_duration >= 1800 THEN '30m-2h'
                 WHEN v.visit_duration >= 300 THEN '5m-30m' WHEN v.visit_duration >= 60 THEN '1m-5m'
                 WHEN v.visit_duration >= 1 THEN '1s-1m' WHEN v.visit_duration >= 0 THEN '0s' END AS band,
            CASE WHEN v.visit_duration >= 7200 THEN 7200 WHEN v.visit_duration >= 1800 THEN 1800
                 WHEN v.visit_duration >= 300 THEN 300 WHEN v.visit_duration >= 60 THEN 60
                 WHEN v.visit_duration >= 1 THEN 1 WHEN v.visit_duration >= 0 THEN 0 END AS band_start,
            t.views, t.cpa_clicks, t.cpc_clicks, t.revenue
          FROM visits_clean v LEFT JOIN (
            SELECT visit_id, count(*) FILTER (WHERE event = 'access') AS views,
                   count(*) FILTER (WHERE event = 'cpa click') AS cpa_clicks,
                   count(*) FILTER (WHERE event = 'cpc click') AS cpc_clicks,
                   sum(CASE WHEN event <> 'access' THEN price END) AS revenue
            FROM timeline GROUP BY visit_id) t ON v.visit_id = t.visit_id)
        WHERE band IS NOT NULL
        GROUP BY band, band_start"""),
    "page_transition_values": _with("""
        SELECT from_type, from_id, to_type, to_id, CAST(sum(steps) AS BIGINT) AS steps, count(*) AS n, avg(value) AS cpm
        FROM (SELECT visit_id, from_type, from_id, page_type AS to_type, page_id AS to_id, count(*) AS steps, avg(pre_cpm) AS value
              FROM (SELECT *, lag(page_type) OVER w AS from_type, lag(page_id) OVER w AS from_id FROM scored WHERE event = 'access'
                    WINDOW w AS (PARTITION BY visit_id ORDER BY event_time, page_type, page_id, request))
              WHERE from_type IS NOT NULL GROUP BY ALL)
        GROUP BY from_type, from_id, to_type, to_id"""),
    "page_value_by_source": _with("""
        SELECT source, page_type, page_id, avg(cpm_visit) AS cpm, count(*) AS n, stddev_samp(cpm_visit) AS sd
        FROM vpv LEFT JOIN visit_sources USING (visit_id) GROUP BY source, page_type, page_id"""),
    "divided_page_revenue": _with(""", views AS (SELECT *, row_number() OVER () AS view FROM timeline WHERE event = 'access'),
        clicks AS (SELECT *, row_number() OVER () AS click FROM timeline WHERE event <> 'access'),
        pairs AS (SELECT view, coalesce(c.price, 0) / count(*) OVER (PARTITION BY click) AS share
                  FROM clicks c JOIN views v ON c.visit_id = v.visit_id AND v.event_time <= c.event_time)
        SELECT page_type, page_id, count(*) AS views, count(DISTINCT visit_id) AS visits, coalesce(sum(share), 0.0) AS revenue
        FROM views LEFT JOIN (SELECT view, sum(share) AS share FROM pairs GROUP BY view) USING (view)
        GROUP BY page_type, page_id"""),
    "single_visitor_influence": _with(""", by_user AS (
          SELECT page_type, page_id, user_id, sum(cpm_visit) AS value, count(*) AS visits
          FROM vpv JOIN visits_clean USING (visit_id) GROUP BY page_type, page_id, user_id),
        rest AS (
          SELECT a.page_type, a.page_id, a.user_id, sum(b.value) / sum(b.visits) AS cpm
          FROM by_user a JOIN by_user b ON a.page_type = b.page_type AND a.page_id = b.page_id AND a.user_id <> b.user_id
          GROUP BY a.page_type, a.page_id, a.user_id)
        SELECT page_type, page_id, sum(value) / sum(visits) AS cpm, CAST(sum(visits) AS BIGINT) AS n, count(*) AS visitors,
               min(rest.cpm) AS cpm_low, max(rest.cpm) AS cpm_high
        FROM by_user LEFT JOIN rest USING (page_type, page_id, user_id) GROUP BY page_type, page_id"""),
}
