"""Preparing text corpora for language-model training: one module for each operator, composed from Spark jobs.

The named jobs over a folder of tables are in :mod:`ordermill.llm.queries`.
"""
