"""Preparing training text: quality, safety, deduplication, mixing, sharding and packing."""
