"""Batch jobs.

Every job takes `(spark, input_dir, warehouse_dir)` and returns a DataFrame. Tables are read from the warehouse
if they exist there, and from the input directory otherwise. Without `warehouse_dir`, a job that writes
tables performs a dry run in a temporary warehouse.
"""
