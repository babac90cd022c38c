"""Itemsets, rules, encoding, splitting and decision-tree operators."""
