"""Operations for preparing language-model training data.

Each module holds one operation over ordinary DataFrames: an id column, a text
column, and whatever else the caller's rows carry. ``queries`` applies them to
the tables of a source folder.
"""
