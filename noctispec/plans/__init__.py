"""Reusable query plan patterns that distribute work evenly across the cluster despite key skew."""
