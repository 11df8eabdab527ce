"""Generic DataFrame operators that are independent of the register and work on any entity table.

All operators assume that the data may be skewed, with one key holding a large share of the rows.
"""
