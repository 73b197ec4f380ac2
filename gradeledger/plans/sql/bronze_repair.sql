-- The last row of every run of equal grades in a chain.
WITH ends AS (
    SELECT *, row_number() OVER chain AS place,
           school_year - min(school_year) OVER (PARTITION BY student_number) + 1 AS study_year
    FROM grade_versions
    WINDOW chain AS (PARTITION BY student_number, term_code, code
                     ORDER BY entry_number, equivalent_grade DESC, subject_number DESC)
    QUALIFY equivalent_grade IS DISTINCT FROM lead(equivalent_grade) OVER chain
)
SELECT * EXCLUDE (place, study_year)
         REPLACE (if(study_year <= 4, study_year, NULL) AS academic_level, (row_number() OVER runs)::INT AS entry_number),
       ends.entry_number AS old_entry_number, place - lag(place, 1, 0) OVER runs AS merged_rows
FROM ends WINDOW runs AS (PARTITION BY student_number, term_code, code ORDER BY place)
