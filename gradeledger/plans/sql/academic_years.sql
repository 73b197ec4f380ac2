-- The yearly roll-up of the semester table.
WITH semesters AS ($semestral_grades) FROM ($years_of_semesters)
