"""Readers and writers for the lake's raw inputs and landed tables."""
