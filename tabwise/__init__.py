"""tabwise: tabular profiling, cleaning, sampling and modelling as Spark DataFrame jobs.

Sub-packages:

* ``sources``   – explicit schemas and readers for the raw inputs, packed-line parsing.
* ``functions`` – column expressions (dates, numbers, hashing) that stay inside the JVM.
* ``operators`` – reusable DataFrame-to-DataFrame operators (profiling, statistics,
  encoding, sampling, neighbours, curves).
* ``models``    – MLlib estimator presets, the nearest-neighbour classifier and tuning.
* ``plans``     – the credit, campaign and retail studies built from those operators.
* ``streaming`` – Structured Streaming versions of the sales ingestion jobs.
* ``jobs``      – command-line entry points that read inputs and write result tables.
"""

__version__ = "0.1.0"
