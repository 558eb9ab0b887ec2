"""Preparation of language-model training data: filters, de-duplication, packing and output."""
