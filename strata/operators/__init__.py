"""DataFrame -> DataFrame building blocks.  Column names are parameters; none of these
modules knows the sales model."""
