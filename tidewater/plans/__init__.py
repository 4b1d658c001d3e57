"""Ready-made jobs over the standard tables.

Each job is a function ``(spark, base)`` where ``base`` is the folder holding
the tables as ``{base}/{table}.parquet``.  It returns the job's result as a
DataFrame; jobs whose purpose includes writing an output write it to a fresh
folder under the session's shared work folder (``spark.checkpoint.dir``) and
return what was written.
"""
