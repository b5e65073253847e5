"""Spark-native analytics for a proof-of-stake ledger chain.

The package flattens the node's nested blocks into day-partitioned tables of
blocks, operations and balance updates, loads landing files with strict
schema checks, verifies completeness and freshness, and answers ledger,
governance, baking and transfer questions as DataFrame jobs.

Modules:

* ``schemas``     declared table schemas and required columns
* ``session``     session settings and shared working folders
* ``sources``     table readers, JSON-line landing files, manifests, markers
* ``functions``   column expressions shared by many jobs
* ``operators``   DataFrame -> DataFrame building blocks
* ``plans``       named jobs that read a table folder and return a result
* ``streaming``   Structured Streaming jobs
"""

__version__ = "0.1.0"
