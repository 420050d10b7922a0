"""Operators that prepare text, vector and web-capture tables for training language models."""
