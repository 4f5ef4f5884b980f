"""Corpus preparation for language-model training, as Spark jobs.

Every operator takes DataFrames and parameters; the query functions in ``jobs`` read a
data folder and apply an operator to the whole table.  Nothing outside this subpackage
imports it.
"""
