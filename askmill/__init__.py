"""Collect, merge and analyse the questions of a question-and-answer site with Spark."""

__version__ = "0.1.0"
