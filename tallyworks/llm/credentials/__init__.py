"""Detect leaked keys and passwords, ignoring similar-looking hashes, ids and placeholders.

A high-recall regex extracts candidates, and a random forest trained on labelled findings
filters out false positives. Both run as built-in Spark expressions.
"""
