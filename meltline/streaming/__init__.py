"""Incremental versions of the feature blocks over event tables arriving as streams of files."""
