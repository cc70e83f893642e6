"""Relational operators over the tracker tables, one function per step."""
