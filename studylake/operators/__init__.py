"""Generic DataFrame operators with no clinical-trial logic.

Every operator tolerates heavy key skew; the module that defines it explains how it handles a
hot key.
"""
