"""entityforge: declarative entity builds on Spark.

An *entity* is an output table described one column at a time: each
attribute is a named function of columns taken from one or more source
tables. The engine joins the sources strictly one to one on their keys
(rejecting null, repeated and missing keys), optionally reduces fact tables
to a coarser grain first (UNIQUE and SUM modes), applies the functions,
conforms the rows to a declared output schema and writes the result. Every
step is an ordinary DataFrame plan that Catalyst optimises and Spark runs in
parallel; entities may read other entities built in the same run.
"""

from entityforge.errors import DefinitionError

__all__ = ["DefinitionError"]
