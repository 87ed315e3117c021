"""Operators that prepare text corpora for training language models.

Each module holds one operator. Its general function takes DataFrames and
parameters; where a module also has a function of ``(spark, tables_dir)``, that
one applies the operator to the whole table ``documents`` or ``conversations``.
Nothing else in the library imports this package.
"""
