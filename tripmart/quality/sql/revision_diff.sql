WITH versions AS (SELECT file_name, revision, source, count(*) AS copies FROM classified
    WHERE origin != 'backfill' GROUP BY ALL),
steps AS (
    SELECT *, coalesce(lag(revision) OVER (PARTITION BY file_name ORDER BY revision), 0) AS previous
    FROM (SELECT DISTINCT file_name, revision FROM trip_revisions)
),
sides AS (
    SELECT steps.file_name, steps.revision, source,
           sum(if(versions.revision = previous, copies, 0))::BIGINT AS copies_before,
           sum(if(versions.revision = previous, 0, copies))::BIGINT AS copies_after
    FROM steps JOIN versions ON steps.file_name = versions.file_name AND versions.revision IN (previous, steps.revision)
    GROUP BY ALL
)
SELECT file_name, revision, source.*, copies_before, copies_after FROM sides WHERE copies_before != copies_after
