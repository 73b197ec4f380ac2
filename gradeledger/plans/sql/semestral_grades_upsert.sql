-- The semester table merged with the averages of the merged silver table.
WITH target AS ($semestral_grades), source AS ($semestral_grades_from_silver) FROM ($merged_semesters)
