"""Preparing text corpora for training language models.

Each module holds one operation over a corpus table: mixing sources to target
weights, counting tokens, packing documents into sequences, sharding,
formatting conversations with tool calls, writing token matrices, scoring
toxicity, grouping near copies, exact nearest neighbours and document
fingerprints.  ``jobs`` applies them to the tables of a dataset folder.
"""
