"""Analytic operators: lazy DataFrame-to-DataFrame functions over clean sales lines."""
