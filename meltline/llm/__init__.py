"""Preparing text corpora for language-model training: fingerprints, decontamination, extraction, token
counts, quality scores, secret scans, near-duplicates, URL filters, mixing and token files."""
