"""Operators for preparing language-model training data.

Each module holds one operator (a function from DataFrame to DataFrame with its
own parameters) and the job that applies it to a folder of tables.  Nothing
else in the library depends on this package.
"""
