"""Preparation of text, pages and vectors for language-model training.

Each module holds one operator: a function of DataFrames with its own general interface.
``jobs`` applies the operators to whole tables of a data folder and derives compact result columns.
Vocabulary files are arguments; where none is given, the folder named by ``TOKENIZER_DIR`` is used.
"""
