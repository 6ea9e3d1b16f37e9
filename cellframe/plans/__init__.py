"""End-to-end jobs: each takes (spark, base folder, parameters) and returns the job's DataFrame.

Each job module also carries the job's result stated in plain SQL over the raw tables (``*_SQL`` constants),
which the tests compare with the DataFrame result.
"""
