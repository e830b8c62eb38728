"""Brute-force Python reference implementations of the analyses. They share no code with the library."""
