"""Analyses of sites, readings and relations, implemented as DataFrame transformations."""
