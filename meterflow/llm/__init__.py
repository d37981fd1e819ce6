"""Operators for preparing large text corpora: filtering, de-duplication, privacy, tokens and packing."""
