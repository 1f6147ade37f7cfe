"""Business jobs composed from the operators.

Each module holds the pure DataFrame functions of one job family and the
``run_*(spark, data_dir)`` entry points that read the tables and apply them
with the job's default parameters.
"""
