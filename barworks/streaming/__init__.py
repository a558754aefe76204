"""Streaming jobs over the quote topic and over folders of landing files."""
