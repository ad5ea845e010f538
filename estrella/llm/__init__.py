"""Preparation of text for training language models: filtering, de-duplication, mixing, encoding."""
