"""Operators for preparing text and embedding corpora: filtering, de-duplication, search, mixing and encoding."""
