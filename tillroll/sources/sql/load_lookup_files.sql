WITH split AS (
    SELECT file_name, line_no, line_text,
           [nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
               AS fields
    FROM lookup_lines
), judged AS (
    SELECT file_name, line.line_no, line.fields,
           line.fields[list_position(header.fields, 'holiday_date')] AS holiday_date,
           line.fields[list_position(header.fields, 'household_size')] AS household_size,
           line.fields[list_position(header.fields, 'population')] AS population,
           CASE WHEN len(line.fields) <> len(header.fields) THEN 'bad_field_count'
                WHEN TRY_CAST(holiday_date AS DATE)::VARCHAR IS DISTINCT FROM holiday_date
                  OR NOT regexp_full_match(household_size, '[0-9]+')
                  OR NOT regexp_full_match(population, '[0-9]+') THEN 'bad_value'
                ELSE 'loaded' END AS outcome
    FROM split AS line JOIN split AS header USING (file_name)
    WHERE header.line_no = 1 AND line.line_no > 1 AND line.line_text <> ''
)
SELECT file_name, line_no, outcome,
       if(outcome = 'loaded', fields[1], NULL) AS field_1,
       if(outcome = 'loaded', fields[2], NULL) AS field_2,
       if(outcome = 'loaded', fields[3], NULL) AS field_3,
       if(outcome = 'loaded', fields[4], NULL) AS field_4
FROM judged
