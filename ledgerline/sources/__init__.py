"""Readers of landed and stored data, each with an explicit schema."""
