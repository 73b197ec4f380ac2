-- Honors by the published bands, from `general_weighted_average`.
CASE WHEN general_weighted_average BETWEEN 1.00 AND 1.25 THEN 'President''s lister'
     WHEN general_weighted_average BETWEEN 1.26 AND 1.75 THEN 'Dean''s lister'
     ELSE 'None' END
