"""The project's jobs: analytical questions, data-quality reports and batch jobs.

Every job has a DataFrame-level form, taking cleaned or raw frames, and a
runnable form taking ``(spark, tables_dir)`` that reads the landed tables
under ``tables_dir``.
"""
