-- Each page's text link per crop: by position in the exceptional months, else by name form.
WITH wanted AS (
    SELECT series_id, crop, report_month, strftime(report_month, '%Y-%m') AS month,
           CASE WHEN month IN ('1995-01', '1995-03', '2009-09') THEN 2
                WHEN crop = 'cotton' AND month BETWEEN '1996-01' AND '1996-04' THEN 2
                WHEN crop = 'cotton' AND month = '2008-10' THEN 3
           END AS position
    FROM newest_pages, unnest(['corn', 'cotton', 'soybean']) AS crops(crop)
), picks AS (
    SELECT series_id, crop, report_month, link_no, href, name_form
    FROM link_month_check
    JOIN release_links USING (series_id, report_month, kind, link_no)
    JOIN wanted USING (series_id, crop, report_month)
    WHERE kind = 'txt' AND month <> '2010-12' AND link_no = coalesce(position, link_no)
    QUALIFY row_number() OVER (
        PARTITION BY series_id, crop, report_month ORDER BY name_form <> 'long', name_form <> 'short', link_no) = 1
)
SELECT series_id, crop, report_month,
       CASE WHEN month = '2010-12' THEN 'suppressed'
            WHEN position IS NOT NULL THEN if(link_no IS NULL, 'override_missing', 'override')
            WHEN link_no IS NULL THEN 'no_links'
            WHEN name_form IN ('long', 'short') THEN name_form
            ELSE 'first'
       END AS reason,
       link_no, href
FROM wanted LEFT JOIN picks USING (series_id, crop, report_month)
