-- The crop markers with Unicode's white space spelled out.
SELECT crop, replace(start_pattern, '\s', '[\s\v\x85\pZ]') AS start_pattern,
       list_transform(end_patterns, lambda pattern: replace(pattern, '\s', '[\s\v\x85\pZ]')) AS end_patterns
FROM crop_markers
