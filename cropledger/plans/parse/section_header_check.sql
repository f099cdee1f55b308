-- The first header in the top three lines of each current text, against the text's month.
WITH matches AS (
    SELECT *, regexp_extract(
               regexp_replace(lower(raw_line), '[\s\v\x85\pZ]+', ' ', 'g'),
               'bulletin - (\d{1,6}) - \d{1,6} ((?:january|february|march|april|may|june|july|august|september'
               || '|october|november|december) (?:19|20)\d\d)(?:\D|$)', ['issue', 'month']) AS header
    FROM current_lines WHERE line_no <= 3
), headers AS (
    SELECT series_id, crop, report_month, arg_min(header, line_no) AS header
    FROM matches WHERE header.issue <> '' GROUP BY ALL
)
SELECT series_id, crop, report_month, header.issue::INTEGER AS issue_no,
       strptime(header.month, '%B %Y')::DATE AS header_month,
       CASE WHEN header IS NULL THEN 'no_header'
            WHEN header_month = report_month THEN 'ok'
            ELSE 'wrong_month'
       END AS verdict
FROM current_texts LEFT JOIN headers USING (series_id, crop, report_month)
