"""Supervised learning on Spark: profile, split, transform, fit, tune and compare.

``functions``  column expressions
``sources``    readers and writers
``operators``  reusable, table-agnostic DataFrame transformations
``plans``      batch jobs over the car, photo and training-log tables
``streaming``  Structured Streaming jobs over the same tables
"""

__version__ = "0.1.0"
