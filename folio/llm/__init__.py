"""Operators for preparing large text corpora: extraction, filtering, de-duplication, packing."""
