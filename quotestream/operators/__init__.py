"""DataFrame -> DataFrame operators.  They work on batch input and, where noted, on
streaming input too."""
