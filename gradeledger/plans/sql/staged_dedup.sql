-- Distinct staged rows with their number of copies.
SELECT *, count(*) AS copies FROM staged_grades GROUP BY ALL
