"""Application log analysis: word statistics, head and tail previews, and file layouts."""
