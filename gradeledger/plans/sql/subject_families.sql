-- Codes with the least code that they reach through equal spellings and titles.
WITH RECURSIVE texts AS (
    SELECT DISTINCT code, unnest(['code', 'title']) AS kind, unnest([code, descriptive]) AS text
    FROM (FROM grade_versions UNION ALL BY NAME FROM staged_grades)
), traits AS (
    SELECT DISTINCT code, kind,
           trim(regexp_replace(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                               '[[:space:]]+', ' ', 'g'), ' ') AS trait
    FROM texts
), links AS (
    SELECT DISTINCT a.code AS here, b.code AS there FROM traits a JOIN traits b USING (kind, trait)
    WHERE kind = 'code' OR trait <> ''
), reach AS (
    SELECT here AS code, there AS reached FROM links
    UNION
    SELECT code, there FROM reach JOIN links ON reached = here
)
SELECT code, min(reached) AS family, count(*) AS family_codes FROM reach GROUP BY ALL
