"""DataFrame -> DataFrame operators: cleaning, quantiles, relational helpers and checks."""
