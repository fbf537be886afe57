"""Text preprocessing for language model training: cleaning, deduplication and tokenization.

Nothing else in the library depends on this package. Its operators take DataFrames with the columns
listed in their docstrings and ignore any extra columns, regardless of name.
"""
