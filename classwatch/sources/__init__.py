"""Readers and decoders: message tables, labelled datasets and matrix text."""
