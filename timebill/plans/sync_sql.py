"""DuckDB statements of the sync results, used to test the Spark jobs."""

# Sync parameters the statements assume: folder path, link prefix,
# refresh slice bounds (20160 minutes in 14 days, 5-minute runs).
TAG_PATH = "'/Cases/'"
URL_PREFIX = "'https://cases.example/case?num='"
EMPTY_MD5 = "'d41d8cd98f00b204e9800998ecf8427e'"

_TAGS = rf"""
tags AS (
    SELECT case_id, case_number AS name, {TAG_PATH} AS path,
           coalesce(regexp_replace(case_catch_word, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS description,
           {URL_PREFIX} || case_number AS url
    FROM cases WHERE case_id > 0)
"""

_CATALOG = f"""
localized AS (
    SELECT work_code_id, l.text AS label
    FROM (SELECT work_code_id, unnest(labels) AS l FROM work_codes
          WHERE is_active = 1 AND lower(work_code_type) = 't')
    WHERE lower(l.language) = 'english'),
paged AS (
    SELECT CAST((row_number() OVER (ORDER BY work_code_id) - 1) // 500 AS INTEGER) AS page,
           CAST(row_number() OVER (ORDER BY work_code_id) AS INTEGER) AS pos, work_code_id, label
    FROM localized),
digests AS (
    SELECT page, md5(string_agg(work_code_id || coalesce(label, 'null'), '' ORDER BY pos)) AS digest
    FROM paged GROUP BY page),
fp AS (
    SELECT CAST(count(*) AS INTEGER) AS pages, md5(coalesce(string_agg(digest, '' ORDER BY page), '')) AS fingerprint
    FROM digests)
"""

_SLICE = """
slice AS (
    SELECT CASE WHEN n > 500 THEN 500 WHEN n < 10 THEN 10 ELSE n END AS n
    FROM (SELECT count(*) // (20160 // 5) AS n FROM cases)),
runs AS (
    SELECT CAST((row_number() OVER (ORDER BY case_id) - 1) // (SELECT n FROM slice) + 1 AS INTEGER) AS run,
           case_id, name
    FROM tags)
"""

CASE_TO_TAG_SQL = f"WITH {_TAGS} SELECT case_id, name, path, description, url FROM tags"

CASE_COUNT_SQL = "SELECT count(*) AS n FROM cases"

CASE_KEYSET_PAGE_SQL = """
WITH a AS (SELECT case_id FROM cases WHERE case_id > 0 ORDER BY case_id LIMIT 1 OFFSET 24)
SELECT case_id, case_number FROM cases WHERE case_id > (SELECT case_id FROM a) ORDER BY case_id LIMIT 5
"""

LOCALIZED_WORK_CODES_SQL = f"WITH {_CATALOG} SELECT work_code_id, label FROM localized"

WORK_CODE_PAGE_SQL = f"WITH {_CATALOG} SELECT page, pos, work_code_id, label FROM paged"

CATALOG_FINGERPRINT_SQL = f"WITH {_CATALOG} SELECT pages, fingerprint FROM fp"

ACTIVITY_TYPE_SNAPSHOT_SQL = f"WITH {_CATALOG} SELECT work_code_id AS code, label FROM localized"

CATALOG_SYNC_SQL = f"""WITH {_CATALOG}
SELECT work_code_id AS code, label FROM localized WHERE (SELECT fingerprint FROM fp) <> {EMPTY_MD5}"""

INCREMENTAL_CASE_SYNC_SQL = CASE_TO_TAG_SQL

ROLLING_CASE_REFRESH_SQL = f"WITH {_TAGS}, {_SLICE} SELECT run, case_id, name FROM runs"

TAG_UPSERT_SQL = f"""WITH {_TAGS},
old AS (SELECT name, arg_min(struct_pack(path, description := 'old', url), case_id) AS r
        FROM tags WHERE case_id % 2 = 0 GROUP BY name),
new AS (SELECT name, arg_min(struct_pack(path, description, url), case_id) AS r
        FROM tags WHERE case_id % 3 = 0 GROUP BY name),
merged AS (
    SELECT coalesce(new.name, old.name) AS name, coalesce(new.r, old.r) AS r
    FROM old FULL OUTER JOIN new ON old.name = new.name)
SELECT name, r.path AS path, r.description AS description, r.url AS url FROM merged"""

SYNC_STATE_SQL = f"""WITH {_TAGS}, {_SLICE}, {_CATALOG}
SELECT coalesce((SELECT max(case_id) FROM tags), 0) AS last_sync_id,
       coalesce((SELECT max(case_id) FROM runs WHERE run = 1), 0) AS last_refreshed_id,
       (SELECT fingerprint FROM fp) AS catalog_hash,
       CASE WHEN (SELECT fingerprint FROM fp) <> {EMPTY_MD5} THEN TIMESTAMPTZ '2026-01-01 00:00:00+00'
            ELSE TIMESTAMPTZ '2025-12-31 12:00:00+00' END AS catalog_synced_at"""
