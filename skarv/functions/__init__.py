"""Column expressions built from Spark's built-in functions only.

Everything here stays inside the JVM and whole-stage code generation: no
Python runs per row.
"""
