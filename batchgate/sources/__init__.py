"""Inputs and outputs: delivered row tables, delivered CSV files, JDBC."""
