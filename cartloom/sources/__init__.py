"""Readers, validators and writers for the shop's input formats."""
