-- The report links of each month's newest served page.
SELECT series_id, report_month, kind, link_no, href, link_url
FROM fetched_links SEMI JOIN newest_pages USING (fetch_id)
