"""Generic DataFrame transformations, independent of the catalogue's tables.

They assume that keys can be heavily skewed: they aggregate before shuffling and never send a whole
group to a single task.
"""
