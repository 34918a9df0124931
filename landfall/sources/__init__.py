"""Readers for landing areas and line tables, listings and scratch folders."""
