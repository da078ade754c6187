"""Column expressions: parsing, casting, day arithmetic and band labelling.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so the expressions run inside whole-stage code generation and never
call back into Python.
"""
