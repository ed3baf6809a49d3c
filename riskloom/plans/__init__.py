"""Job entry points. Each takes a session and a directory of tables, and returns a DataFrame.

Jobs never modify their input directory. Jobs that write tables take ``warehouse_dir``, and jobs
that deploy or apply models take ``registry_dir``. Both default to a new directory under
``spark.checkpoint.dir``. A warehouse can also be used as the input directory for report jobs.
"""
