"""Inputs: file listings and current versions, key/value and delimited records, real files."""
