"""Preparation of text corpora for training: cleaning, de-duplication, mixing and packing.

Every operator takes DataFrames and returns DataFrames. ``queries`` applies each of them
to a folder of delivered tables.
"""
