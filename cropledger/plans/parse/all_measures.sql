-- The rows of all three parsers, marked by origin.
SELECT *, 'txt' AS origin FROM text_measure_values
UNION ALL BY NAME SELECT *, 'xls' AS origin FROM sheet_measure_values
UNION ALL BY NAME SELECT *, 'manual' AS origin FROM manual_measure_values
