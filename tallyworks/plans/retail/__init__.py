"""Cleaning, loading, reports and models for raw customer, product and order exports."""
