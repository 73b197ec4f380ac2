-- The current subjects of the merged silver table, each from its own semester.
WITH silver AS ($silver_history_upsert) FROM ($subjects_of_silver)
