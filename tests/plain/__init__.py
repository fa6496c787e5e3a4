"""Naive single-machine reference implementations of the queries. They share no code with the library.

Each public function takes a ``Study`` and yields the expected rows for the corresponding query.
"""
