"""Puts the repository root on the import path for pytest runs from any folder."""
