"""Reference SQL for the queries that plain SQL over the landing tables can state.

Each constant computes, over the tables registered as views under their own
names, the same rows as the query of the same name; tests run them in DuckDB
and compare.  Queries that need the XML content parsed have no entry here.
"""

LAST_LOAD_DATE_SQL = """
SELECT max(lastexecutiondate) AS run_ts FROM load_dates
"""

CHANGED_JOBS_SQL = """
SELECT DISTINCT project, job, path, version, tool_version
FROM job_changes
WHERE tool_version IS NOT NULL
"""

CONTEXT_CATALOG_SQL = """
SELECT project, context_group, version, tool_version, path FROM context_group_catalog
"""

JOB_FILE_IDENTITY_SQL = """
WITH f AS (
  SELECT DISTINCT path, regexp_extract(path, '[^/]*$') AS file_name FROM job_items
), r AS (
  SELECT path, file_name,
         CASE WHEN strpos(file_name, '.') > 0 THEN split_part(file_name, '.', 1) ELSE file_name END AS project,
         CASE WHEN strpos(file_name, '.') > 0
              THEN replace(substr(file_name, strpos(file_name, '.') + 1), '.item', '') END AS rest
  FROM f
)
SELECT path, file_name, project,
       CASE WHEN rest IS NULL THEN NULL
            WHEN strpos(rest, '_') > 0 THEN regexp_extract(rest, '^(.*)_[^_]*$', 1)
            ELSE '' END AS job,
       CASE WHEN rest IS NULL THEN NULL
            WHEN strpos(rest, '_') > 0 THEN regexp_extract(rest, '_([^_]*)$', 1)
            ELSE rest END AS version
FROM r
"""

CONTEXT_FILE_IDENTITY_SQL = """
WITH f AS (
  SELECT DISTINCT path, regexp_extract(path, '[^/]*$') AS file_name FROM context_items
), s AS (
  SELECT path, file_name,
         CASE WHEN strpos(file_name, '.') > 0 THEN regexp_extract(file_name, '^(.*)\\.[^.]*$', 1)
              ELSE file_name END AS stem
  FROM f
)
SELECT path, file_name, string_split(path, '/')[2] AS project,
       CASE WHEN strpos(stem, '_') > 0 THEN regexp_extract(stem, '^(.*)_[^_]*$', 1) ELSE stem END AS context_group,
       CASE WHEN strpos(stem, '_') > 0 THEN regexp_extract(stem, '_([^_]*)$', 1) ELSE 'unknown' END AS version
FROM s
"""

ARTIFACT_INVENTORY_SQL = """
WITH landed AS (
  SELECT path, captured_ts, length, content, 'job' AS kind FROM job_items
  UNION ALL SELECT path, captured_ts, length, content, 'context' FROM context_items
  UNION ALL SELECT path, captured_ts, length, content,
         CASE WHEN string_split(path, '/')[3] = 'context' THEN 'context_properties' ELSE 'job_properties' END
  FROM property_files
  UNION ALL SELECT path, captured_ts, length, content, 'screenshot' FROM screenshot_files
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY captured_ts DESC) AS rn,
         count(*) OVER (PARTITION BY path) AS captures
  FROM landed
), latest AS (
  SELECT path, kind, captures, captured_ts AS last_captured_ts,
         CASE WHEN content IS NOT NULL THEN length END AS length,
         regexp_extract(path, '[^/]*$') AS file_name,
         CASE kind WHEN 'job' THEN '.item' WHEN 'job_properties' THEN '.properties'
                   WHEN 'screenshot' THEN '.screenshot' END AS suffix
  FROM ranked WHERE rn = 1
), named AS (
  SELECT *,
         CASE WHEN strpos(file_name, '.') > 0
              THEN replace(substr(file_name, strpos(file_name, '.') + 1), suffix, '') END AS rest,
         CASE WHEN strpos(file_name, '.') > 0 THEN regexp_extract(file_name, '^(.*)\\.[^.]*$', 1)
              ELSE file_name END AS stem
  FROM latest
)
SELECT path, kind,
       CASE WHEN suffix IS NOT NULL
            THEN CASE WHEN strpos(file_name, '.') > 0 THEN split_part(file_name, '.', 1) ELSE file_name END
            ELSE string_split(path, '/')[2] END AS project,
       CASE WHEN suffix IS NOT NULL
            THEN CASE WHEN rest IS NULL THEN NULL
                      WHEN strpos(rest, '_') > 0 THEN regexp_extract(rest, '^(.*)_[^_]*$', 1) ELSE '' END
            ELSE CASE WHEN strpos(stem, '_') > 0 THEN regexp_extract(stem, '^(.*)_[^_]*$', 1) ELSE stem END
       END AS name,
       CASE WHEN suffix IS NOT NULL
            THEN CASE WHEN rest IS NULL THEN NULL
                      WHEN strpos(rest, '_') > 0 THEN regexp_extract(rest, '_([^_]*)$', 1) ELSE rest END
            ELSE CASE WHEN strpos(stem, '_') > 0 THEN regexp_extract(stem, '_([^_]*)$', 1) ELSE 'unknown' END
       END AS version,
       captures, last_captured_ts, length
FROM named
"""

#: Failures of each job since its latest success.
FAILING_JOBS_SQL = """
WITH runs AS (
  SELECT DISTINCT execution_id, project, job, started_ts, exit_code FROM task_executions WHERE exit_code IS NOT NULL
), counted AS (
  SELECT *, sum(CASE WHEN exit_code = 0 THEN 1 ELSE 0 END) OVER later AS successes_from_here,
         row_number() OVER later AS from_last
  FROM runs WINDOW later AS (PARTITION BY project, job ORDER BY started_ts DESC, execution_id DESC)
)
SELECT project, job, count(*) FILTER (successes_from_here = 0) AS failures,
       min(started_ts) FILTER (successes_from_here = 0) AS failing_since,
       CAST(max(exit_code) FILTER (from_last = 1) AS INTEGER) AS last_exit_code
FROM counted GROUP BY project, job
"""
