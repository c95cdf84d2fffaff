"""Cluster concerns that every job shares: the session, shared storage, sizing and iteration."""
