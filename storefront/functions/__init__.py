"""Column expressions shared by the jobs: text keys, categories, periods, URLs and money.

Every function maps Columns to a Column built only from Spark SQL functions, so
the expressions stay inside whole-stage code generation and apply to whole
tables at once.
"""
