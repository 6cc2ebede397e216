"""Readers of the raw tables, the revenue ledger and table publishing."""
