"""stowage: storage-inventory analytics on Spark.

Given snapshots of research workspaces (their metadata tables, workflow
submissions, bucket listings, bucket lookups and copy logs), stowage finds the
files nothing refers to, reports storage use and cost per workspace, recommends
storage classes and break-even days, plans copies and restores, and reconciles
finished transfers.  Every job is a lazy DataFrame plan over all workspaces at
once; nothing moves or deletes an object.  Actions are written as reviewable
tables and manifests.

Layout:

* ``stowage.functions``  - Column expressions (paths, units, attribute JSON).
* ``stowage.sources``    - readers for snapshots, logs and listings; writers.
* ``stowage.operators``  - DataFrame -> DataFrame building blocks.
* ``stowage.plans``      - named jobs ``(spark, tables_dir) -> DataFrame``.
* ``stowage.streaming``  - incremental versions of the listing and log jobs.
"""

__version__ = "0.1.0"
