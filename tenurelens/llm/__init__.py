"""Operators for preparing training text: each works on DataFrames of documents,
pages, vectors or conversations and scales with the tables it is given."""
