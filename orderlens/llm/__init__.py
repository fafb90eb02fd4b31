"""Operations for preparing language-model training data, each a function on DataFrames.

Every operator works on whole tables and whole texts, takes its settings as
arguments and returns a DataFrame. ``jobs`` binds them to the tables of a data folder.
"""
