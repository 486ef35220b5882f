"""DataFrame -> DataFrame operators.  Keys, schemas and parameters are
arguments, so the operators serve any parent/child pair of captured tables."""
