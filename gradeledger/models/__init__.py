"""Statistical models of students and subjects, fitted on Spark."""
