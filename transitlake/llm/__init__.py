"""Preparing text corpora for language-model training: one module per operator, jobs over stored tables in ``jobs``."""
