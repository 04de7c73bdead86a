"""Supervised and weakly supervised text quality classification."""
