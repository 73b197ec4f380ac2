-- Subject effects after ten alternations with student effects.
WITH RECURSIVE grades AS (
    SELECT student_number, code, equivalent_grade AS grade, avg(equivalent_grade) OVER () AS overall FROM ($attempts)
), effects AS (
    SELECT DISTINCT code, 0::DOUBLE AS effect, 0 AS sweep FROM grades
    UNION ALL
    SELECT code, sum(grade - overall - strength) / (count(*) + 5), sweep + 1
    FROM grades JOIN (
        SELECT student_number, sweep, sum(grade - overall - effect) / (count(*) + 5) AS strength
        FROM grades JOIN effects USING (code) WHERE sweep < 10 GROUP BY ALL
    ) USING (student_number) GROUP BY code, sweep
)
SELECT code, count(*) AS attempts, avg(grade) AS mean_grade, max(overall + effect) AS adjusted_grade
FROM grades JOIN effects USING (code) WHERE sweep = 10 GROUP BY ALL
