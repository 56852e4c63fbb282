"""DuckDB SQL stating what the visitor and comparison queries return, over the raw tables as views."""

from __future__ import annotations

from pageworth.plans.query_sql import _epoch, _with

_CLICKS = "(SELECT 'cpa' AS kind, * FROM cpa UNION ALL SELECT 'cpc' AS kind, * FROM cpc)"

LAST_VIEW_BEFORE_CLICK = _with(f""", numbered AS (SELECT *, row_number() OVER () AS click FROM {_CLICKS})
    SELECT kind, user_id, click_time, price, page_type, page_id, seconds FROM (
      SELECT c.kind, c.user_id, c.click_time, c.price, v.page_type, v.page_id, c.click_time - v.access_time AS seconds,
             row_number() OVER (PARTITION BY click ORDER BY v.access_time DESC NULLS LAST, v.page_type DESC, v.page_id DESC) AS rank
      FROM numbered c LEFT JOIN classified v ON v.user_id = c.user_id AND v.access_time <= c.click_time)
    WHERE rank = 1""")

REBUILT_VISITS = _with(f""", events AS (
      SELECT user_id, {_epoch('eventtime')} AS t, 1 AS is_view FROM access_views
      UNION ALL SELECT user_id, click_time, 0 FROM {_CLICKS}),
    numbered AS (
      SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY t RANGE UNBOUNDED PRECEDING) AS session FROM (
        SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY user_id ORDER BY t) <= 1800 THEN 0 ELSE 1 END AS starts
        FROM events WHERE t IS NOT NULL)),
    sessions AS (
      SELECT user_id, min(t) AS start_time, max(t) AS end_time, CAST(sum(is_view) AS BIGINT) AS views,
             CAST(sum(1 - is_view) AS BIGINT) AS clicks FROM numbered GROUP BY user_id, session)
    SELECT s.*, (SELECT count(*) FROM visits_clean v WHERE v.user_id = s.user_id
                  AND greatest(v.visit_start_time - 60, s.start_time) <= least(v.visit_start_time + v.visit_duration - 1, s.end_time)
                ) AS logged_visits FROM sessions s""", visits_end="2016-12-02")

LOG_CLOCK_OFFSETS = _with(f""", events AS (
      SELECT *, row_number() OVER () AS i FROM (
        SELECT 'access_log' AS log, day, user_id, {_epoch('eventtime')} AS t FROM access_views
        UNION ALL SELECT kind || '_clicks', day, user_id, click_time FROM {_CLICKS}) WHERE t IS NOT NULL),
    shifts AS (SELECT CAST(range AS INTEGER) AS d FROM range(-300, 301)),
    fitting AS (
      SELECT DISTINCT i, log, day, d FROM events e JOIN visits_clean v ON v.user_id = e.user_id
        AND e.t >= v.visit_start_time - 300 AND e.t < v.visit_start_time + v.visit_duration + 300
      JOIN shifts ON e.t + d >= v.visit_start_time AND e.t + d < v.visit_start_time + v.visit_duration),
    totals AS (SELECT log, day, count(*) AS events FROM events GROUP BY log, day),
    counts AS (
      SELECT log, day, events, d, coalesce(n, 0) AS n FROM totals CROSS JOIN shifts
      LEFT JOIN (SELECT log, day, d, count(*) AS n FROM fitting GROUP BY log, day, d) USING (log, day, d))
    SELECT log, day, any_value(events) AS events, max(n) FILTER (WHERE d = 0) AS fits,
           arg_max(d, (n, -abs(d), -d)) AS "offset", max(n) AS best_fits
    FROM counts GROUP BY log, day""", visits_end="2016-12-02")

POOLED_PAGE_VALUES = _with(""", types AS (
      SELECT page_type, count(*) AS k, sum(n) AS total, sum(n * cpm) / sum(n) AS m, sum(n * n) AS squares,
             coalesce(sum((n - 1) * sd * sd) FILTER (WHERE n > 1), 0) / nullif(sum(n) - count(*), 0) AS w
      FROM stats GROUP BY page_type),
    spread AS (
      SELECT page_type, greatest(0, coalesce((sum(n * (cpm - m) ** 2) - (any_value(k) - 1) * any_value(w))
             / nullif(any_value(total) - any_value(squares) / any_value(total), 0), 0)) AS b
      FROM stats JOIN types USING (page_type) GROUP BY page_type)
    SELECT page_type, page_id, cpm, n, weight, weight * cpm + (1 - weight) * m AS pooled_cpm FROM (
      SELECT *, CASE WHEN b > 0 THEN n * b / (n * b + w) ELSE 0.0 END AS weight
      FROM stats JOIN types USING (page_type) JOIN spread USING (page_type))""")


def page_revenue_lift_sql(min_visits: int = 1000) -> str:
    return _with(f""", paid AS (
      SELECT visit_id, count(*) FILTER (WHERE event = 'access') AS views,
             coalesce(sum(price) FILTER (WHERE event <> 'access'), 0.0) AS revenue
      FROM timeline GROUP BY visit_id HAVING views > 0),
    v AS (SELECT paid.*, source FROM paid LEFT JOIN visit_sources USING (visit_id)),
    seen AS (SELECT DISTINCT visit_id, page_type, page_id FROM timeline WHERE event = 'access'),
    pages AS (SELECT page_type, page_id FROM stats WHERE cpm > 0 AND n > {min_visits}),
    matches AS (
      SELECT p.page_type, p.page_id, v.visit_id, any_value(v.revenue) AS revenue, avg(o.revenue) AS others
      FROM pages p JOIN seen s USING (page_type, page_id) JOIN v USING (visit_id)
      LEFT JOIN v o ON o.views = v.views AND o.source IS NOT DISTINCT FROM v.source
        AND NOT EXISTS (SELECT 1 FROM seen x WHERE x.visit_id = o.visit_id AND x.page_type = p.page_type AND x.page_id = p.page_id)
      GROUP BY p.page_type, p.page_id, v.visit_id)
    SELECT page_type, page_id, count(*) AS visits, count(others) AS matched,
           avg(revenue) FILTER (WHERE others IS NOT NULL) AS revenue_with, avg(others) AS revenue_without,
           avg(revenue - others) AS lift FROM matches GROUP BY page_type, page_id""")


VISITOR_SQL: dict[str, str] = {
}
