"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this package. Its operators take and return DataFrames, and
`viewtide.llm.queries` applies each of them to the tables in a dataset directory.
"""
