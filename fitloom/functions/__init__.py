"""Pure, row-wise column expressions evaluated in the JVM.

Inputs are column names or SQL expressions. Each expression is sent to Spark as a single SQL string, since
every operator applied to a Python ``Column`` costs about twenty JVM calls.
"""
