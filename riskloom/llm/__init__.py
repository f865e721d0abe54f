"""Text corpus preprocessing for language model training.

Operators take DataFrames and read only the columns listed in their docstrings, so additional
columns can have any name. `jobs` applies the operators to the tables in a data directory. Nothing
else in the library depends on this package.
"""
