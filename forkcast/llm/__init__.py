"""Web corpus preprocessing for language model training: filtering, deduplication, tokenization and packing.

Operators that add columns preserve all input rows and columns. An input column with the same name as an added
column is overwritten; no other name collisions are possible. Nothing else in the library depends on this package.
"""
