"""Training-data preparation: deduplication, filtering, mixing, packing and scoring of text documents.

Every operator is a function on DataFrames with an id and a text column. `queries` applies each of
them to the `documents` table of a data folder.
"""
