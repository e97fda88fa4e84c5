"""Readers: raw tables, CRM CSV exports and landed account files."""
