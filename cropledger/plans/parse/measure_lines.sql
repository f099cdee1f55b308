-- The first cleaned line that carries each measure's label.
WITH wanted AS (
    SELECT * FROM rules_in_force WHERE kind = 'txt'
), found AS (
    SELECT save_id, measure_name, min(line_no) AS line_no, arg_min(line_text, line_no) AS line_text
    FROM wanted JOIN current_lines USING (series_id, crop, report_month)
    WHERE CASE WHEN NOT contains(line_text, label_text) THEN false
               WHEN match_kind = 'word'
                   THEN regexp_matches(line_text, '(^|[^\pL\pN_])' || regexp_escape(label_text) || '($|[^\pL\pN_])')
               ELSE true END
    GROUP BY ALL
)
SELECT series_id, crop, report_month, measure_name, rule_id, line_no, line_text
FROM wanted LEFT JOIN found USING (save_id, measure_name)
