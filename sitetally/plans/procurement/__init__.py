"""Procurement pipelines that compare the annual budget, internal orders and deliveries.

The business terms for these are *enlarged plan*, *plan* and *fact*. Measure names combine that initial
with `q` for quantity or `c` for cost: `e_c` is budgeted cost, `p_q` ordered quantity and `f_q` delivered quantity.
"""
