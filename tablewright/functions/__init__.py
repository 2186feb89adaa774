"""Column expressions: every function takes and returns ``Column`` objects.

They compile to native Spark expressions, so they stay inside whole-stage
code generation and need no Python at run time.
"""
