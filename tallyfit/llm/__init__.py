"""Cleaning, deduplicating, scoring and packing text for language-model training.

Operators take a DataFrame with a bigint ``doc_id`` and a string ``text``. Extra columns may have
any name. They are ignored or passed through, and overwritten only by an output of the same name.
"""
