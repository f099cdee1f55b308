-- The lines of the current texts, as saved and as cleaned.
SELECT *, regexp_replace(translate(lower(raw_line), '*:', ''), '^[\s\v\x85\pZ]+', '') AS line_text
FROM (
    SELECT series_id, crop, report_month, generate_subscripts(lines, 1)::INTEGER AS line_no, unnest(lines) AS raw_line
    FROM (SELECT *, string_split_regex(body, '\r\n|\r|\n') AS lines FROM current_texts)
)
