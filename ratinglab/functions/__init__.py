"""Column expressions: features, validity rules, hashing and line parsing.

All of them are built from ``pyspark.sql.functions`` so they run inside
whole-stage code generation; none is a Python UDF.
"""
