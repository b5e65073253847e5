"""Named jobs: each reads the tables of a dataset folder and returns its result.

Every job has the signature ``job(spark, root) -> DataFrame`` where ``root`` is
the folder holding one Parquet table per name.  Parameters that a job needs
beyond its tables have documented defaults in the job's module.
"""
