"""Text corpus preparation for language model training: filter, deduplicate, score, mix, pack and search.

Every operator takes DataFrames and the names of the columns it needs. Reporting operators return only their
documented columns; operators that filter, modify or repeat rows preserve the input columns, regardless of their names.
Nothing else in the library depends on this package.
"""
