"""Pseudonymisation and encryption of direct identifiers."""
