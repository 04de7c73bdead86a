"""Exact and near-duplicate detection for documents."""
