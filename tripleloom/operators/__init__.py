"""Corpus-level DataFrame operators."""
