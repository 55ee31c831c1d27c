"""Named jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is the folder holding the snapshot tables (see
``stowage.sources.snapshots``).  The functions only declare plans; nothing
runs until the caller acts on the result or uses a ``run_*``/``write_*`` job.
"""
