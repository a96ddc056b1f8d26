"""Jobs and reports, with one package per subject area.

Each package's modules define DataFrame transformations, and its ``queries`` module applies them
to a directory of input tables.
"""
