"""Corpus preparation for LLM training: extraction, labelling, filtering, deduplication, tokenisation and data layout.

Row-wise operators append their output columns to the input, overwriting any with the same name. Null text
is treated as an empty string, and empty input returns an empty DataFrame with the usual output schema.
"""
