"""Operators that prepare text corpora for language-model training, each as a Spark job.

Every module holds one operator over DataFrames and a query function of
``(spark, folder)`` that applies it to a whole input table.  Nothing else in
the library imports this subpackage.
"""
