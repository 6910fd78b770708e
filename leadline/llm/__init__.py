"""Preparing text corpora for language-model training.

One module per operator. Operators take DataFrames and the names of their id and text
columns, touch no other column, and are independent of the rest of the library but for
general helpers. ``queries`` applies them to the tables of one folder.
"""
