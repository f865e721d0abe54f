"""Generic DataFrame transformations, parameterised by columns and keys."""
