"""Generic DataFrame operators, independent of the payments domain."""
