"""Readers for landed vendor files, stored tables and a relational database."""
