"""Movie rating analysis: item similarity, recommendations and rating models."""
