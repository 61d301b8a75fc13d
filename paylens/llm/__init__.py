"""Preparing text for training language models: cleaning, de-duplication,
scoring, mixing, packing, sharding and nearest neighbours.

Every operator takes DataFrames and returns DataFrames.  ``queries`` applies
them to a folder of tables."""
