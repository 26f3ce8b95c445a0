"""Similarity, graph and machine learning models of listening behaviour."""
