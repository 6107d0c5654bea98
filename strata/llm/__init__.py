"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface; ``strata.llm.jobs`` runs
them with production parameters over a folder of corpus tables.
"""
