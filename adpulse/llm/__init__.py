"""Text preparation for language-model training: measure, deduplicate, scan, encode, pack.

Every operator takes a DataFrame and column names and returns a DataFrame;
``queries`` holds ready-made jobs over a folder of landed tables.
"""
