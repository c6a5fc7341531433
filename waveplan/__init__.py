"""waveplan: plan and track mailbox moves in waves, as Spark DataFrame jobs.

The package is organised by the kind of work:

* ``functions`` - column expressions (text folding, GUID codecs, size parsing, ...).
* ``sources``   - reading landed exports and writing validated staging tables.
* ``operators`` - reusable DataFrame-to-DataFrame steps (filters, normalisers,
  master sync, wave edits, delegation graph).
* ``plans``     - the reports and jobs, each a function of ``(spark, base_dir)``.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
