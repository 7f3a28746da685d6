"""Operators that turn a collection of text documents into training data for language models."""
