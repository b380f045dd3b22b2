"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this package. Its operators take DataFrames with `doc_id` and
`text` columns; `queries` applies each operator to a directory of tables.
"""
