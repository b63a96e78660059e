"""Delay model: labels, sampling, features and the tuned decision tree (Spark MLlib)."""
