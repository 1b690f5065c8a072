"""Batch jobs. Each takes a session and the location of the tables, and returns a DataFrame.

``sql/`` states the same results in DuckDB's SQL, in a file named after each job. The tests hold
the jobs to these statements.
"""
