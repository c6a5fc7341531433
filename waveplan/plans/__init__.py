"""Reports and jobs over the landed tables.

Each public function takes ``(spark, base_dir, ...)``: the folder holding the
landed tables and the job's parameters. The work itself is done by a
``*_from`` companion that takes DataFrames, so it can run on any source.
"""
