-- Per student, level and semester: all reported current versions up to that semester's last term.
WITH latest AS ($latest_grade_versions),
kept AS (FROM latest WHERE school_year BETWEEN 2022 AND 2026 AND academic_level IS NOT NULL),
semesters AS (
    SELECT student_number, academic_level AS year_level, semester, max(school_year) AS school_year,
           max(term_code) AS last_term
    FROM kept GROUP BY ALL
), programs AS (SELECT student_number, max(program) AS program FROM latest GROUP BY ALL)
SELECT student_number, p.program, s.year_level, s.semester,
       list({'year_level': k.academic_level, 'semester': k.semester, 'school_year': k.school_year,
             'subject_number': subject_number, 'code': code, 'descriptive': descriptive,
             'equivalent_grade': equivalent_grade::DECIMAL(9, 2), 'units': units, 'remarks': remarks,
             'term_code': term_code, 'entry_number': entry_number}
            ORDER BY term_code, subject_number, code, entry_number, equivalent_grade) AS student_stats,
       s.school_year
FROM semesters s JOIN programs p USING (student_number) JOIN kept k USING (student_number)
WHERE term_code <= last_term
GROUP BY ALL
