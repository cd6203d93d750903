"""Reusable DataFrame operators: selection, classification, folding, grading."""
