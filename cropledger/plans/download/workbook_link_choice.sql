-- Each page's workbook link, by name form.
WITH picks AS (
    SELECT series_id, report_month, link_no, href,
           CASE WHEN regexp_matches(lower(href), '(^|/)bulletin-\d\d-\d\d-\d{4}\.xls$') THEN 'long'
                WHEN regexp_matches(lower(href), '(^|/)bulletin\d{4}(v\d+)?\.xls$') THEN 'short'
                ELSE 'first'
           END AS form
    FROM release_links
    WHERE kind = 'xls'
    QUALIFY row_number() OVER (
        PARTITION BY series_id, report_month ORDER BY form <> 'long', form <> 'short', link_no) = 1
)
SELECT series_id, report_month, coalesce(form, 'no_links') AS reason, link_no, href
FROM newest_pages LEFT JOIN picks USING (series_id, report_month)
