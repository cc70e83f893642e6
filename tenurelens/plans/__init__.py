"""Whole jobs built from the operators: features, analysis, publishing."""
