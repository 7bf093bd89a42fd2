"""Predictive models trained on ERP tables and form data."""
