"""Jobs: each reads its inputs from a base folder of raw tables, runs the operators and,
where the job publishes something, stores it.  Every job takes ``(spark, base_dir)`` first.
"""
