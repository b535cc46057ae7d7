"""The shop's batch jobs, by subject.

A job takes a session and its input location and returns its result as a DataFrame. The input is either
``data_dir``, the folder of Parquet tables, or ``folder``, a folder of raw files. Jobs that write take an
``output`` location; without one, whatever they have to write goes to the run's scratch space.

Constants ending in ``_SQL`` state a job's result in DuckDB's SQL, as plainly as possible and with no regard
for scale. The tests hold each job to its statement.
"""
