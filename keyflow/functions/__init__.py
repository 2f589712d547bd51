"""Column expressions: tokenising, field parsing, codecs, instants, JSON.

Every function here returns a native Spark Column, so it runs inside
whole-stage code generation with no Python in the data path.
"""
