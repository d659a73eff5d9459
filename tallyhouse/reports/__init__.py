"""Analyses and exports on top of orders, lines and dimensions."""
