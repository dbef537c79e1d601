"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, operators take a DataFrame with an integer ``doc_id`` column and a
``text`` column. Reporting operators read only these two columns. Filters and transformations pass
all other columns through unchanged, so extra columns may have any name.
"""
