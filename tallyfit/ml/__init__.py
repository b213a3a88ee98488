"""Spark ML stages: text features, word vectors and linear models."""
