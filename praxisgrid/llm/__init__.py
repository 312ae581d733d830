"""Operators that prepare large text corpora for language-model training.

Each module holds one operator as a function over DataFrames and, where one is useful on
its own, the job that applies it to the ``documents`` table.  Nothing outside this
subpackage depends on it.
"""
