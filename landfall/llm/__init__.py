"""Operators that turn a raw document corpus into language-model training data.

Nothing outside this package imports it. Each module holds one operator that
works on any DataFrame with the columns it names; ``jobs`` applies them to the
tables of a folder, and ``corpus_pipeline`` at the top of the repository chains
five of them.
"""
