"""Preparation of training text at scale: filters, duplicate removal, archives and mixing.

Each operator is a function over DataFrames and names its input columns as
parameters.  Nothing else in the library imports this subpackage.
"""
