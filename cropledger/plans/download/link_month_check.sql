-- The form of each link's file name for each crop, and whether the name fits the page's month.
SELECT series_id, crop, report_month, kind, link_no,
       lower(regexp_extract(href, '[^/]*$')) AS file_name,
       CASE WHEN regexp_full_match(file_name, 'bulletin-\d\d-\d\d-\d{4}(\.txt|\.xls|_' || crop || '\.txt)') THEN 'long'
            WHEN regexp_full_match(file_name, 'bulletin\d{4}(v\d+)?\.(txt|xls)') THEN 'short'
            WHEN file_name IN ('latest.txt', 'latest.xls') THEN 'latest'
            ELSE 'other'
       END AS name_form,
       CASE name_form
            WHEN 'long' THEN file_name[10:11] || file_name[16:19] = strftime(report_month, '%m%Y')
            WHEN 'short' THEN file_name[9:10] || '20' || file_name[11:12] = strftime(report_month, '%m%Y')
            WHEN 'latest' THEN true
            ELSE contains(file_name, strftime(report_month, '%Y'))
       END AS belongs
FROM release_links, unnest(['corn', 'cotton', 'soybean']) AS crops(crop)
