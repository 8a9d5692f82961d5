"""Ready-to-run queries and jobs, each a function of ``(spark, data_dir)``.

Queries are read-only. Jobs also take ``warehouse_dir``, write tables there and return the written data. If that
argument is omitted, a job uses a new warehouse inside the cluster's shared checkpoint directory.
"""
