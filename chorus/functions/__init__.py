"""Column expressions shared by batch and streaming jobs.

Everything here is built from Spark's own functions, so it runs inside
whole-stage code generation (or as interpreted higher-order functions) on the
executors, never as Python.
"""
