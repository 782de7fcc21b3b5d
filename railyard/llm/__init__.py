"""Operations on text and embedding corpora for preparing language-model training data.

Each module holds one operation on DataFrames; ``queries`` binds them to the
tables of a data folder. Nothing else in the library imports this subpackage.
"""
