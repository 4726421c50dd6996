"""Jobs that prepare a text corpus for language-model training.

Each module holds one operator with a general interface on DataFrames, and a job of
``(spark, source_dir)`` that applies it to a whole table.  Nothing outside this package
imports it.
"""
