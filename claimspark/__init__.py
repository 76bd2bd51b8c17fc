"""claimspark: screening healthcare claims for denial risk on Apache Spark.

The package is organised by role:

* ``functions`` - column expressions (code normalisation, title case, amount
  parsing, token decoding ...) that stay inside Spark's generated code.
* ``sources`` - readers and writers for raw tables, landed CSV files, layer
  tables and policy documents.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks: cleaning,
  quarantine, joins, aggregates, rules, models, retrieval, triage, audit and
  privacy.
* ``plans`` - whole jobs that chain operators over a folder of input tables.
* ``streaming`` - Structured Streaming ingestion of landed files.
"""

__version__ = "0.1.0"
