"""Readers and writers: raw tables, layer tables, landed CSV files and policy documents."""
