"""DataFrame operators shared across jobs.

All operators return exact results and remain parallel under heavy key skew.
"""
