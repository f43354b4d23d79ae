"""User-facing jobs. Each takes a session and the folder of delivered tables."""
