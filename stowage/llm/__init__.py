"""Text operators for preparing language-model training data.

Every operator takes and returns DataFrames and names the columns it reads, so
input may carry further columns.  Nothing outside this package imports it.
"""
