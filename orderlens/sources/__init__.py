"""Readers of the delivered tables and the versioned table store."""
