-- The saves of a run over the early fetches, overlaid with those of a run over all fetches.
WITH first_run AS (
    WITH listing_pages AS (FROM listing_pages WHERE fetched_at < TIMESTAMPTZ '2026-02-15 00:00:00+00'),
         report_files AS (FROM report_files WHERE fetched_at < TIMESTAMPTZ '2026-02-15 00:00:00+00')
    FROM {{harvest_reports}} WHERE saved_path IS NOT NULL
), second_run AS (
    FROM harvest_reports WHERE saved_path IS NOT NULL
)
SELECT series_id, saved_path, crop, report_month, coalesce(second_run.file_id, first_run.file_id) AS file_id,
       CASE WHEN first_run.file_id IS NULL THEN 'added'
            WHEN second_run.file_id IS NULL THEN 'kept'
            WHEN first_run.file_id = second_run.file_id THEN 'unchanged'
            ELSE 'replaced'
       END AS change_kind
FROM first_run FULL JOIN second_run USING (series_id, saved_path, crop, report_month)
