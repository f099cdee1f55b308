-- Each crop's table in each downloaded text, from two lines above its title to its best end marker.
WITH started AS (
    SELECT file_id, crop, body, end_patterns,
           regexp_extract(body, '(?i)' || start_pattern) AS title,
           string_split_regex(body, '(?i)' || start_pattern)[1] AS above,
           substr(body, length(above) + length(title) + 1) AS below
    FROM (SELECT DISTINCT file_id, body FROM report_files WHERE kind = 'txt' AND http_status = 200)
    CROSS JOIN marker_patterns
), ended AS (
    SELECT *, CASE WHEN title <> '' THEN list_position(
               list_transform(end_patterns, lambda pattern: regexp_matches(below, '(?i)' || pattern)), true)
           END AS end_rank
    FROM started
)
SELECT file_id, crop,
       CASE WHEN end_rank IS NOT NULL THEN 'ok' WHEN title <> '' THEN 'no_end' ELSE 'no_start' END AS outcome,
       end_rank,
       CASE WHEN end_rank IS NOT NULL THEN
           array_to_string(string_split(chr(10) || above, chr(10))[2:][-3:], chr(10))
           || title || string_split_regex(below, '(?i)' || end_patterns[end_rank])[1]
       END AS section
FROM ended
