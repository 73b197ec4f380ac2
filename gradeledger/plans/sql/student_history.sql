-- The yearly history of the metrics table.
WITH metrics AS ($student_metrics) FROM ($history_of_metrics)
