-- Published honors beside those of the corrected averages without a failure.
SELECT student_number, term_code, coalesce(p.academic_honors, 'None') AS published_honors,
       if(failed_subjects = 0, c.academic_honors, 'None') AS verified_honors,
       c.general_weighted_average AS corrected_average, failed_subjects, published_honors <> verified_honors AS needs_review
FROM ($semestral_grades) p FULL JOIN ($semestral_grades_corrected) c USING (student_number, term_code)
WHERE p.academic_honors <> 'None' OR c.academic_honors <> 'None'
