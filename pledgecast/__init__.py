"""Spark jobs that clean crowdfunding CSV exports and train a tuned campaign success classifier."""

__version__ = "0.1.0"
