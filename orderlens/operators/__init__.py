"""Relational building blocks: keyed upserts, crediting, metrics, sequences, graphs, models."""
