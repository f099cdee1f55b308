-- Every delivered download once per crop, counted by what became of it.
SELECT crop,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'download_error'
            WHEN kind <> 'txt' THEN 'not_text'
            ELSE outcome
       END AS outcome,
       count(*) AS deliveries, sum(coalesce(strlen(body), 0))::BIGINT AS body_bytes
FROM report_files CROSS JOIN crop_markers LEFT JOIN crop_sections USING (file_id, crop)
GROUP BY ALL
