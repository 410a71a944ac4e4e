"""Preparing text corpora for training language models: filtering, deduplicating,
decontaminating, sharding and packing whole document tables with Spark.

Operators take and return DataFrames; :mod:`fleetspark.llm.jobs` applies each to a
``documents`` table. Nothing else in the library depends on this subpackage.
"""
