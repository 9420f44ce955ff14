"""Column expressions that use only Spark's built-in functions.

Many reference their argument more than once, so pass a plain column rather than an expensive expression.
"""
