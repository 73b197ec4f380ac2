-- Honors without a gap between the bands, from `general_weighted_average`.
CASE WHEN general_weighted_average <= 1.25 THEN 'President''s lister'
     WHEN general_weighted_average <= 1.75 THEN 'Dean''s lister'
     ELSE 'None' END
