"""Training-data operators for text corpora: tokenising, deduplication, filtering, chat formatting.

Every operator takes and returns DataFrames; no other package of the library imports this one.
"""
