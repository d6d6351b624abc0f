"""Generic DataFrame transformations, independent of the marketplace domain.

All tolerate data skew: a hot key with a third of all rows never has to fit in a single task.
"""
