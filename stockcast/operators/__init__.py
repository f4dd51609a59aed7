"""Lazy DataFrame operators: cleaning, features, split, model, risk, serving and reports."""
