"""DuckDB statements of the intake results, used to test the Spark jobs.

Each constant is a complete query over views named after the tables.
The shared fragments restate the intake rules (distinct groups, their
rows, relevant tags, work code, user and first failed check) in SQL.
"""

# Posting parameters the statements assume: tag paths, zero-charge codes.
TAG_PATHS = "('/Cases/', 'Cases')"
ZERO_CHARGE_CODES = "('ADMIN', 'CALL')"

_BASE = f"""
g AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY group_id ORDER BY posted_at) AS rn FROM time_groups)
    WHERE rn = 1),
tag_rows AS (
    SELECT group_id, unnest(range(len(tags))) AS tag_pos, unnest(tags) AS tag FROM g),
rtags AS (
    SELECT group_id, CAST(tag_pos AS INTEGER) AS tag_pos, tag.name AS name, tag.path AS path
    FROM tag_rows WHERE tag.path IN {TAG_PATHS}),
time_rows_x AS (
    SELECT group_id, unnest(range(len(time_rows))) AS row_pos, unnest(time_rows) AS r FROM g),
codes AS (
    SELECT group_id, count(DISTINCT r.activity_type_code) AS n_codes,
           bool_or(r.activity_type_code IS NULL) AS any_null, min(r.activity_type_code) AS code,
           sum(coalesce(r.duration_secs, 0)) AS worked_secs
    FROM time_rows_x GROUP BY group_id),
facts AS (
    SELECT g.group_id, g.total_duration_secs, g.user.experience_weighting_percent AS w,
           CASE WHEN codes.n_codes = 1 AND NOT codes.any_null AND codes.code <> '' THEN codes.code END AS work_code,
           CAST(coalesce(codes.worked_secs, 0) AS BIGINT) AS worked_secs
    FROM g LEFT JOIN codes USING (group_id)),
hours AS (
    SELECT *, CASE WHEN coalesce(work_code IN {ZERO_CHARGE_CODES}, false) THEN 0 ELSE total_duration_secs END AS t
    FROM facts),
charge AS (
    SELECT *, t <> worked_secs AS edited,
           CASE WHEN t <> worked_secs THEN t ELSE (CAST(t AS BIGINT) * w + 50) // 100 END AS chargeable_secs
    FROM hours),
emails AS (
    SELECT lower(email) AS email_key, min(login_id) AS login_id FROM persons WHERE email IS NOT NULL GROUP BY 1),
logins AS (SELECT DISTINCT lower(login_id) AS k FROM persons),
users AS (
    SELECT g.group_id, g.user.external_id AS e, g.user.email AS user_email,
           g.user.external_id IS NULL OR regexp_matches(g.user.external_id, '^\\s*$') AS blank
    FROM g),
resolved AS (
    SELECT u.group_id,
           CASE WHEN NOT u.blank AND l.k IS NOT NULL THEN u.e
                WHEN NOT u.blank AND regexp_matches(u.e, '^[^@]*@[^@]+@*$') THEN e1.login_id
                WHEN u.blank THEN e2.login_id END AS login
    FROM users u
    LEFT JOIN logins l ON NOT u.blank AND l.k = lower(u.e)
    LEFT JOIN emails e1 ON e1.email_key = lower(u.e)
    LEFT JOIN emails e2 ON e2.email_key = lower(u.user_email)),
checked AS (
    SELECT g.group_id, f.work_code, r.login,
           CASE WHEN NOT EXISTS (SELECT 1 FROM rtags WHERE rtags.group_id = g.group_id) THEN 'NO_TAGS'
                WHEN len(g.time_rows) = 0 THEN 'NO_ROWS'
                WHEN f.work_code IS NULL THEN 'BAD_WORK_CODE'
                WHEN r.login IS NULL THEN 'UNKNOWN_USER' END AS reason
    FROM g JOIN facts f USING (group_id) JOIN resolved r USING (group_id)),
case_keys AS (SELECT lower(case_number) AS k, min(case_id) AS case_id FROM cases GROUP BY 1),
requests AS (
    SELECT t.group_id, t.tag_pos, t.name, k.case_id, c.work_code, c.login
    FROM rtags t JOIN checked c ON c.group_id = t.group_id AND c.reason IS NULL
    LEFT JOIN case_keys k ON k.k = lower(t.name)),
complete AS (
    SELECT * FROM requests
    WHERE group_id NOT IN (SELECT group_id FROM requests WHERE case_id IS NULL))
"""


def _hours(secs: str) -> str:
    """Whole seconds as hours, half up to two places."""
    return f"CAST(((CAST({secs} AS BIGINT) * 100 + 1800) // 3600) / 100.0 AS DECIMAL(8,2))"


DEDUPE_REDELIVERIES_SQL = """
SELECT group_id, min(posted_at) AS first_posted_at, CAST(count(*) AS INTEGER) AS copies
FROM time_groups GROUP BY group_id
"""

RELEVANT_TAGS_SQL = f"WITH {_BASE} SELECT group_id, tag_pos, name, path FROM rtags"

GROUP_WORK_CODE_SQL = f"WITH {_BASE} SELECT group_id, work_code FROM facts"

DURATION_EDITED_SQL = f"""WITH {_BASE}
SELECT group_id, total_duration_secs <> worked_secs AS edited,
       CAST(total_duration_secs - worked_secs AS BIGINT) AS diff_secs
FROM facts"""

CHARGEABLE_HOURS_SQL = f"""WITH {_BASE}
SELECT group_id, {_hours('worked_secs')} AS worked_hours, {_hours('chargeable_secs')} AS chargeable_hours, edited
FROM charge"""

ACTIVITY_START_DATE_SQL = f"""WITH {_BASE},
starts AS (
    SELECT group_id, min(try_strptime(CAST(r.activity_hour AS VARCHAR), '%Y%m%d%H')) AS activity_start
    FROM time_rows_x WHERE length(CAST(r.activity_hour AS VARCHAR)) = 10 GROUP BY group_id)
SELECT group_id, activity_start, CAST(activity_start AS DATE) AS activity_date
FROM starts WHERE activity_start IS NOT NULL"""

LOGIN_BY_EMAIL_SQL = f"WITH {_BASE} SELECT email_key, login_id FROM emails"

RESOLVE_USER_SQL = f"WITH {_BASE} SELECT group_id, login FROM resolved"

VALIDATE_GROUPS_SQL = f"WITH {_BASE} SELECT group_id, reason FROM checked"

POSTING_REQUESTS_SQL = f"WITH {_BASE} SELECT group_id, tag_pos, name, case_id, work_code, login FROM requests"

UNKNOWN_TAG_REPORT_SQL = f"""WITH {_BASE}
SELECT group_id, string_agg(name, ', ' ORDER BY tag_pos) AS names, CAST(count(*) AS INTEGER) AS unknown_count
FROM requests WHERE case_id IS NULL GROUP BY group_id"""

TAG_DELETE_SQL = f"WITH {_BASE} SELECT DISTINCT name FROM requests WHERE case_id IS NULL"

RATE_REQUESTS_SQL = f"WITH {_BASE} SELECT DISTINCT case_id, work_code, login FROM complete"
