WITH cells AS (
    SELECT 'staging_medicare' AS table_name, *
    FROM (UNPIVOT staging_medicare ON COLUMNS(*) INTO NAME column_name VALUE cell)
    UNION ALL
    SELECT 'staging_hospitals', * FROM (UNPIVOT staging_hospitals ON COLUMNS(*))
    UNION ALL
    SELECT 'staging_icd10', 'raw_line', raw_line FROM staging_icd10)
SELECT table_name, column_name, declared_width,
       max(length(cell))::INTEGER AS longest_chars,
       max(strlen(cell))::INTEGER AS longest_bytes,
       count(*) FILTER (length(cell) > declared_width) AS too_long
FROM {{ declared_widths }} LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
