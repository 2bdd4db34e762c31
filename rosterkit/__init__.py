"""rosterkit: person-record preparation, de-identification and segment reporting on Spark.

Every stage is a lazy ``DataFrame -> DataFrame`` transformation built from Spark SQL
built-in expressions, so Catalyst can prune columns, push filters into the Parquet scan
and keep the work inside whole-stage code generation.
"""

__version__ = "0.1.0"
