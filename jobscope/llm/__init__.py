"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface; ``queries`` applies
them to a folder of tables.  Every operator addresses its columns by the names
it is given and returns a fixed set of columns, so other columns of a table,
whatever they are called, neither matter nor clash.
"""
