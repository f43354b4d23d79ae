"""Preparing text corpora for language-model training: filtering, deduplication, counting, mixing.

Nothing outside this subpackage imports it.
"""
