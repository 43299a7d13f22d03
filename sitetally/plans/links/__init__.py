"""Referential integrity checks that run on the raw tables before loading."""
