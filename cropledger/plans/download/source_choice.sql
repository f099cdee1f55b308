-- The picked text if it fits its month, else the picked workbook if that does.
WITH fitting AS (
    SELECT series_id, crop, report_month, kind, link_url, name_form = 'latest' AS unverified
    FROM link_month_check AS checked
    JOIN release_links USING (series_id, report_month, kind, link_no)
    JOIN text_link_choice AS texts USING (series_id, crop, report_month)
    JOIN workbook_link_choice AS workbooks USING (series_id, report_month)
    WHERE belongs AND checked.link_no = if(kind = 'txt', texts.link_no, workbooks.link_no)
    QUALIFY row_number() OVER (PARTITION BY series_id, crop, report_month ORDER BY kind) = 1
)
SELECT series_id, crop, report_month, kind, link_url, unverified
FROM text_link_choice LEFT JOIN fitting USING (series_id, crop, report_month)
