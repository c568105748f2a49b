"""Batch model serving, and JSON encoding and parsing of requests and responses."""
